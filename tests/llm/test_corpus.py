"""Corpus operators against brute force, library results and exact round trips on small made-up rows."""

import collections
import hashlib
import itertools
import math
import os
import random
import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest

from storeloom.llm import copies, idfiles, mixing, ngrams, pieces, quality, repeats, sketches, suffixes, urls, vectors

DOCS = "doc_id long, text string, lang string, source string, n_chars long, chunk int, kept string"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re") for b in ("st", "nd", "l", "r", "th")]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented documents: copies, near copies, shared passages, odd texts; one source holds most rows."""
    pick = random.Random(7)
    prose = lambda n: " ".join(pick.choice(WORDS) for _ in range(n))
    passage, base = prose(60), prose(200)
    texts = [None, "", " \n\t", "one", "One two", "a" * 5000, "x y " * 400, "日本 éß ▁ \x00 end", base, base, base]
    for k in range(12):
        parts = base.split(" ")
        parts[pick.randrange(200)] = f"changed{k}"
        texts.append(" ".join(parts))
    texts += [f"{prose(40)}\n{passage} {prose(30)}" for _ in range(8)] + [prose(80) for _ in range(25)]
    return [(i, t, "en" if i % 9 else None, "hot" if i % 3 else f"s{i % 4}", None, i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    found = df.collect()
    out = {r["doc_id"]: r for r in found}
    assert len(out) == len(found)
    return out


def test_repeated_passages(docs, rows):
    own = {r[0]: words(r[1]) for r in rows}
    count = collections.Counter(tuple(w[i:i + 35]) for w in own.values() for i in range(len(w) - 34))
    out = by_id(repeats.remove_repeats(docs))
    for i, w in own.items():
        gone = set()
        for k in range(len(w) - 34):
            if count[tuple(w[k:k + 35])] > 1:
                gone.update(range(k, k + 35))
        assert out[i].text == " ".join(x for k, x in enumerate(w) if k not in gone)
        assert (out[i].n_words, out[i].n_removed) == (len(w), len(gone))


def test_repeated_bytes(docs, rows):
    seen, out = set(), by_id(copies.remove_copies(docs))
    for i, text, *_ in rows:
        data, gone = (text or "").encode(), set()
        for k in range(len(data) - 99):
            if data[k:k + 100] in seen:
                gone.update(range(k, k + 100))
            seen.add(data[k:k + 100])
        assert bytes(out[i].kept) == bytes(c for k, c in enumerate(data) if k not in gone)
        assert (out[i].n_removed, out[i].n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))


def test_suffix_array_and_common_prefixes():
    pick = random.Random(2)
    for n in [1, 2, 3] + [60] * 150:
        text = [pick.randint(0, pick.choice([1, 3, 20])) for _ in range(n)]
        order = suffixes.suffix_array(np.array(text, np.uint16))
        assert order.tolist() == sorted(range(n), key=lambda i: text[i:])
        length = suffixes.common_prefixes(np.array(text, np.uint16), order)
        for a, b in itertools.pairwise(order.tolist()):
            same = itertools.takewhile(lambda p: p[0] == p[1], zip(text[a:], text[b:]))
            assert length[b] == len(list(same))


@pytest.mark.parametrize("shingle, percent", [(3, 85), (5, 80)])
def test_near_duplicates(docs, rows, shingle, percent, monkeypatch):
    monkeypatch.setattr(sketches, "TILE_SHINGLES", 1500)  # so that the large group needs several tiles

    def shingles(text):
        w = words(lower(text))
        return {tuple(w[i:i + shingle]) for i in range(len(w) - shingle + 1)} or ({tuple(w)} if w else set())

    sets = {r[0]: shingles(r[1]) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    out = by_id(sketches.near_duplicates(docs, shingle, percent))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in out.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()}


def test_quality_measures(docs, rows):
    out = by_id(quality.judge(docs))
    for i, text, *_ in rows:
        w, text = words(text), text or ""
        count, again = collections.Counter(zip(w, w[1:], w[2:])), set()
        for k, window in enumerate(zip(w, w[1:], w[2:])):
            if count[window] > 1:
                again.update((k, k + 1, k + 2))
        lines = [x for x in text.split("\n") if words(x)]
        r = out[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again))
        assert r.base_failed == (len(w) < 50 or 100 * len(again) > 50 * len(w))
        assert not (r.base_failed and r.kept)
    assert out[30].kept


def test_word_windows_with_similar_hashes_are_different(spark):
    # the low 47 bits of both windows' hashes are equal
    text = " ".join(["a 15044793 b", *(f"w{k}" for k in range(70_000)), "a 20196619 b"])
    docs = spark.createDataFrame([(1, text, "en", "s")], "doc_id long, text string, lang string, source string")
    assert quality.measured(docs).first().n_repeat_words == 0


def test_language_model(docs, rows):
    own = {r[0]: [*words(lower(r[1])), None] for r in rows}
    learned = {i for i in own if zlib.crc32(str(i).encode()) % 7 != 2}
    one = collections.Counter(w for i in learned for w in own[i])
    two = collections.Counter(p for i in learned for p in zip([0, *own[i]], own[i]))
    n, v, s = sum(one.values()), len(one), ngrams.STRENGTH
    state = one + collections.Counter({0: len(learned)})
    root = lambda w: (one[w] + 1) / (n + v + 1)
    chance = lambda last, w: (two[last, w] + s * root(w)) / (state[last] + s)
    for i, r in by_id(ngrams.score_texts(docs)).items():
        assert (r.held_out, r.n_tokens, r.train_tokens) == (i not in learned, len(own[i]), n)
        assert r.n_known == sum(one[w] > 0 for w in own[i])
        assert r.base_score == pytest.approx(sum(math.log10(root(w)) for w in own[i]))
        assert r.score == pytest.approx(sum(math.log10(chance(*p)) for p in zip([0, *own[i]], own[i])))
    assert sum(chance("kast", w) for w in one) + chance("kast", "never seen") == pytest.approx(1)


def test_few_word_pairs_collide_at_any_size():
    assert all(2.0 ** (k / 4) / 2.0 ** ngrams.pair_bits(2.0 ** (k / 4)) <= 2.0 ** -13 for k in range(200))


def test_pieces_match_the_library(docs, rows):
    import sentencepiece
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for i, r in by_id(pieces.encode_pieces(docs, path)).items():
        ids = library.encode(rows[i][1] or "", add_bos=True, add_eos=True)
        assert list(struct.unpack(f"<{r.n_tokens}I", r.ids)) == ids and r.decoded == library.decode(ids)
    pick, own = random.Random(1), pieces.codec(path)
    for _ in range(3000):
        text = "".join(library.id_to_piece(pick.randrange(259, 32000)).replace("▁", " ") for _ in range(pick.randint(1, 6)))
        assert np.frombuffer(own.encode(text), "<u4").tolist() == library.encode(text, add_bos=True, add_eos=True)


def test_id_files_round_trip(spark, docs, rows, scratch):
    from tokenizers import Tokenizer
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    idfiles.write_ids(docs, f"{scratch}/ids")
    out, start = by_id(idfiles.read_ids(spark, f"{scratch}/ids")), 0
    for i, text, *_ in rows:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert (out[i].start, list(struct.unpack(f"<{out[i].n_tokens}I", out[i].ids))) == (start, ids)
        start += len(ids)


def test_codes_are_short_and_decodable():
    counts = np.array([1 << min(k, 50) for k in range(40)] + [0, 1])
    lengths = idfiles.code_lengths(counts)
    assert lengths.max() <= idfiles.LONGEST and lengths[40] == 0
    assert sum(2.0 ** -n for n in lengths[lengths > 0].tolist()) == 1
    ids = np.random.default_rng(0).choice(np.flatnonzero(counts), 5000).astype("<u4")
    bits, checkpoints = idfiles.pack(ids, idfiles.canonical_codes(lengths), lengths)
    assert (idfiles.unpack(bits, checkpoints, len(ids), idfiles.reading_table(lengths)) == ids).all()


def test_url_filter(spark):
    rules = [("allow", "com", "/"), ("block", "bad.com", "/en/"), ("allow", "www.bad.com", "/en/")]
    cases = {"http://WWW.bad.com/en/1": ("www.bad.com/en/", "allow"), "http://m.bad.com/en/1?q": ("bad.com/en/", "block"),
             "http://notbad.com/en/": ("com/", "allow"), "http://essex.org/a": (None, "allow"), "http://xxx.org": (None, "block"),
             "http://free-poker.org/": (None, "block"), "http://free.org/free": (None, "allow"), "casino": (None, "allow"), None: (None, "allow")}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    out = {r.page_id: (r.rule, r.verdict) for r in urls.filter_urls(pages, rules).collect()}
    assert [out[i] for i in range(len(cases))] == list(cases.values())


def test_terms_weigh_more_in_host_names(spark):
    cases = {"http://blog.adult-y.org/a": "block", "http://a.org/adult/education": "allow", "http://a.org/?q=porn": "block",
             "http://a.org/sex?ed=adult": "block", "http://a.org/a#porn": "allow", "http://free-loans.org/": "block",
             "http://a.org/free-loans": "allow", "http://a.org/casino": "allow", "http://a.org/" + "x/" * 50000 + "porn": "block"}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)], "page_id long, url string")
    out = {r.page_id: r.verdict for r in urls.filter_urls(pages, []).collect()}
    assert [out[i] for i in range(len(cases))] == list(cases.values())


def test_ordinary_addresses_pass(spark):
    """Addresses made up for the test in the manner of public bodies, shops, news and reference sites."""
    ordinary = """extension.org/farm-loans library.org/free-download bank.org/credit/loans nhs.example/sexual-health/contraception
        visit-monaco.example/sights/casino news.example/2021/05/lottery-winner-gives-prize museum.example/art/nude-in-the-bath
        help.mail.example/report-spam docs.example/security/malware-removal shop.example/deals/cheap-flights wiki.example/wiki/Poker_face
        school.example/adult-education/evening-classes essex.example/middlesex/council pharmacy.example/opening-hours
        github.example/tracker/issues/12 sport.example/football/odds-and-ends farm.example/visit weather.example/top-stories
        university.example/credit-transfer city.example/parking?payment=credit&offer=free garden.example/weed-control
        cooking.example/hot-chocolate drugs-agency.example/medicines/ travel.example/best-beaches/top-10-free-things-to-do""".split()
    pages = spark.createDataFrame([(i, f"https://www.{u}") for i, u in enumerate(ordinary)], "page_id long, url string")
    assert [ordinary[r.page_id] for r in urls.filter_urls(pages, []).collect() if r.verdict == "block"] == []


def test_url_terms_from_a_file_and_odd_rows(spark, scratch):
    with open(f"{scratch}/terms.txt", "w") as file:
        file.write("# term, weight in host names, weight elsewhere\n\nRed 2 1\nblue 1 1\n")
    terms = urls.read_terms(spark, f"{scratch}/terms.txt")
    assert terms == {"red": (2, 1), "blue": (1, 1)}
    rows = [(None, "http://red.org", "x"), (None, "http://red.org", "x"), (1, "http://a.org/red", None), (1, "http://a.org/red/BLUE", None), (2, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, verdict string")
    assert sorted((r.page_id or 0, r.verdict, r.n_strict, r.n_soft) for r in urls.filter_urls(pages, [], terms=terms).collect()) == [
        (0, "block", 1, 0), (0, "block", 1, 0), (1, "allow", 0, 1), (1, "block", 0, 2), (2, "allow", 0, 0)]
    assert {r.verdict for r in urls.filter_urls(pages, [], terms={}).collect()} == {"allow"}
    assert urls.filter_urls(pages.limit(0), []).count() == 0


def test_mixture_weights():
    tokens = {"a": 1000, "b": 100, "c": 10}
    even, size = mixing.temperature_weights(tokens, max_repeats=3)
    assert max(even[s] * size / tokens[s] for s in tokens) == pytest.approx(3)
    flat, _ = mixing.temperature_weights(tokens, entropy=1.0)
    assert -sum(w * math.log2(w) for w in flat.values()) == pytest.approx(1.0)
    for impossible in ({"entropy": 0.2}, {"entropy": 1.6}, {"max_repeats": 2, "budget": 5000}, {"max_repeats": 0.5}):
        with pytest.raises(ValueError):
            mixing.temperature_weights(tokens, **impossible)


@pytest.mark.parametrize("budget", [None, 9000, 1500])
def test_mixture_order(spark, budget):
    """Passes, quotas and positions follow from the order in which each source's documents are read."""
    sizes = {"web": 3000, "books": 700, None: 60}
    rows = [(k, "a\nb  c\t" * (k % 7) + "d" * (k % 2), source, 1) for source, n in sizes.items() for k in range(n // 10)]
    rows += [(None, None, "web", 1), (None, "x", "web", 1), (None, "x", "web", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, pass int")
    out = mixing.mix_sources(docs, max_repeats=4.0, budget=budget, block_tokens=50).collect()
    count = lambda text: max(1, len((text or "").split()))
    own = {s: collections.Counter((r[0], count(r[1])) for r in rows if r[2] == s) for s in sizes}
    tokens = {s: sum(n * c for (_, n), c in own[s].items()) for s in sizes}
    weights, size = mixing.temperature_weights(tokens, 4.0, None, budget)
    for source in sizes:
        read = sorted((r for r in out if r.source == source), key=lambda r: r.position)
        quota, used = int(weights[source] * size * (1 + 1e-12)), 0
        for r in read:
            assert r.position == pytest.approx(used / quota) and r["pass"] == used // tokens[source]
            assert r.weight == pytest.approx(weights[source])
            used += r.n_tokens
        assert quota - max(n for _, n in own[source]) < used <= quota
        passes = [[(r.doc_id, r.n_tokens) for r in read if r["pass"] == p] for p in range(quota // tokens[source] + 1)]
        assert all(collections.Counter(p) == own[source] for p in passes[:-1]) and collections.Counter(passes[-1]) <= own[source]
        assert len(passes) < 3 or passes[0] != passes[1]


def test_vectors(spark):
    random_ = np.random.default_rng(3)
    base = random_.standard_normal((30, 16))
    rows = [base[k % 30] + 0.12 * random_.standard_normal(16) for k in range(300)]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(rows)] + [(300, rows[0].tolist(), 0), (301, rows[0].tolist(), None)]
    rows += [(302, None, 0), (303, [0.0] * 16, 0), (304, [float("nan")] * 16, 0), (305, [None] * 16, 0)]
    out = {r.vec_id: r for r in vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    good = [r for r in rows if r[0] <= 300]
    unit = np.array([r[1] for r in good]) / np.linalg.norm([r[1] for r in good], axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.93) & np.equal.outer([r[2] for r in good], [r[2] for r in good])
    np.fill_diagonal(near, False)
    assert [out[r[0]].n_links for r in good] == near.sum(axis=1).tolist()
    assert all(out[i].n_links == 0 and out[i].kept for i in range(301, 306)) and near.any()


def few_pairs(spark, n, pairs):
    """Unrelated vectors of one label, the first of which have a near copy each: ids k and n - 1 - k."""
    random_ = np.random.default_rng(5)
    rows = random_.standard_normal((n, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    for k in range(pairs):
        aside = rows[n - 1 - k] - rows[n - 1 - k] @ rows[k] * rows[k]
        rows[n - 1 - k] = 0.94 * rows[k] + (1 - 0.94 ** 2) ** 0.5 * aside / np.linalg.norm(aside)
    table = pa.table({"vec_id": np.arange(n), "embedding": pa.array(list(rows)), "label": np.zeros(n, np.int32)})
    return spark.createDataFrame(table).repartition(8)


def test_few_linked_vectors_in_a_large_label(spark):
    n, pairs = 40_000, 100
    out = vectors.link_vectors(few_pairs(spark, n, pairs)).filter("n_links > 0").collect()
    assert {(r.vec_id, r.n_links, r.component_id) for r in out} == {
        (i, 1, k) for k in range(pairs) for i in (k, n - 1 - k)}


def test_neighbour_graph_finds_links_by_itself(spark):
    n, pairs = 40_000, 100
    rows = few_pairs(spark, n, pairs).withColumnsRenamed({"vec_id": "id", "embedding": "vector"})
    truth = spark.createDataFrame([(0, k, n - 1 - k) for k in range(pairs)], "label int, id long, other long")
    groups, missed = vectors._search(rows, spark.createDataFrame([(0, n)], "label int, size long"), truth, 0.93)
    assert missed.isEmpty() and groups.count() == 2 * pairs


def test_labels_the_graph_leaves_open_are_compared_whole(spark, monkeypatch):
    monkeypatch.setattr(vectors, "_search", lambda rows, sizes, truth, threshold: (
        spark.createDataFrame([], "node long, component long"), truth))
    monkeypatch.setattr(vectors, "BLOCK", 300)
    out = vectors.link_vectors(few_pairs(spark, 2000, 50)).filter("n_links > 0").collect()
    assert {(r.vec_id, r.component_id) for r in out} == {(i, k) for k in range(50) for i in (k, 1999 - k)}


def test_empty_tables(spark, empty, scratch):
    for found in (repeats.remove_repeats(empty), copies.remove_copies(empty), sketches.near_duplicates(empty), quality.judge(empty),
                  ngrams.score_texts(empty), pieces.encode_pieces(empty), mixing.mix_sources(empty),
                  vectors.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))):
        assert found.count() == 0
    idfiles.write_ids(empty, f"{scratch}/none")
    assert idfiles.read_ids(spark, f"{scratch}/none").count() == 0


def test_null_ids_and_repeated_rows(spark):
    text = " ".join(f"{w}{k}" for k in range(5) for w in WORDS)
    docs = spark.createDataFrame([(None, text, "en", "s", 1), (1, text, "en", "s", 1), (1, text, "en", "s", 1)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    for found in (repeats.remove_repeats(docs), copies.remove_copies(docs), sketches.near_duplicates(docs), quality.judge(docs),
                  ngrams.score_texts(docs), pieces.encode_pieces(docs), mixing.mix_sources(docs)):
        assert found.count() == 3
    assert hashlib.sha256(b"".join(bytes(r.kept) for r in copies.remove_copies(docs).collect())).hexdigest() == hashlib.sha256(text.encode()).hexdigest()


def test_vectors_under_one_id_keep_their_own_links(spark):
    a, b = [1.0, 0.0, 0.02], [0.0, 1.0, 0.0]
    rows = [(1, a, 1), (1, b, 1), (2, [1.0, 0.01, 0.0], 1), (3, [0.01, 1.0, 0.0], 1), (4, [1e200, 0.0, 1e198], 1), (5, [1e-200, 0.0, 0.0], 1)]
    got = vectors.link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()
    assert sorted((r["vec_id"], r["n_links"], r["component_id"]) for r in got) == [
        (1, 1, 1), (1, 3, 1), (2, 3, 1), (3, 1, 1), (4, 3, 1), (5, 3, 1)]


def test_counts_beyond_32_bits_come_back_whole():
    counts = np.array([3, 2**32 + 5, 2**40], np.int64)
    assert ngrams.restored(ngrams.squeezed(counts), np.int64).tolist() == counts.tolist()


def test_limits_follow_a_growing_group_without_a_jump(spark):
    """A source of long words among ordinary ones: alone it takes its language's limit, later one of its own."""
    def limit(size):
        rows = [("en", "plain", 100, 450 + i % 90, 0, 0, 0, 5) for i in range(1000)] + [
            ("en", "long", 100, 1800 + i % 300, 0, 0, 0, 5) for i in range(size)]
        counts = spark.createDataFrame(rows, "lang string, source string, n_words long, word_chars long, n_symbols long, "
                                             "n_dup_lines long, n_repeat_words long, n_lines int")
        return quality.limits(counts).filter("source = 'long'").first()["word_length"]
    assert limit(1) < 12 and limit(2000) > 20
    assert abs(limit(199) - limit(201)) < 0.1 * limit(200)
