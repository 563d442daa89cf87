"""URL filter: rules for hosts and paths, then a weighted vocabulary for all other pages.

A rule names a host, which stands for all its subdomains too, and the beginning of a
path; the longest rule that fits decides.  Where none fits, an automaton finds all
terms of the vocabulary in the host, path and query in one reading.  A term is worth more in a host name, which
tells what a whole site is about, than in the address of one page: ``casino`` names a betting site there, and a
building here.  A page is rejected at a weight of two: by one strict term, or by two different soft ones.  A term counts
only between boundaries: next to it stands no letter or digit, so that ``sex`` isn't found in ``essex``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STRICT, SOFT = 2, 1
# Terms by their weights in a host name and elsewhere.  Extend or replace them with a file, see read_terms.
TERMS = {
    # pornography, prostitution, stolen software, fraud: strict everywhere
    (STRICT, STRICT): "porn porno pornos pornstar xxx hentai milf camgirl camgirls sexcam blowjob bukkake gangbang creampie upskirt "
                      "warez keygen keygens crackz nulled carding fullz cvv2 phishing botnet",
    # subjects of a site that other pages mention too: sex, gambling, medicine without prescription, loans at any price, junk mail
    (STRICT, SOFT): "sex sexy sexo adult adults erotic erotica erotik nude nudes naked nsfw fetish bdsm escort escorts webcam webcams stripper "
                    "casino casinos kasino poker roulette blackjack baccarat jackpot slots betting bets bookie bookmaker lottery lotto "
                    "viagra cialis levitra tramadol xanax steroids pills payday spam malware torrent torrents pirate cracked cracks",
    # signs of such sites that are harmless alone
    (SOFT, SOFT): "hot girls girlfriend singles dating hookup swingers lingerie bet wager gambling odds gamble "
                  "kratom vape weed cannabis detox crack serials hack hacks hacked cheats proxy",
    # bait in the names of sites made for clicks; ordinary pages use these words too often to count
    (SOFT, 0): "free cheap cheapest best top win winner winners prize prizes gift gifts bonus bonuses deal deals discount coupon coupons promo promos "
               "offer offers cash money rich earn profit profits crypto bitcoin forex loan loans credit debt ads ad adserver adserv click "
               "clicks clk track tracker tracking traffic banner banners popup popups redirect affiliate affiliates seo backlinks "
               "rank farm followers likes replica replicas rolex download downloads pharmacy drugs meds pharma diet",
}
DEFAULT_TERMS = {term: weights for weights, terms in TERMS.items() for term in terms.split()}

PATTERN = re.compile(r"://([^/?#]*)([^?#]*)([^#]*)", re.DOTALL)
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(ord("A"), ord("Z") + 1)})


def parts(url: str | None) -> tuple[str, str, str]:
    """Host in lower case, path and query; all empty if there is no ``://``."""
    found = PATTERN.search(url or "")
    return (found[1].translate(LOWER), found[2], found[3]) if found else ("", "", "")


def read_terms(spark: SparkSession, path: str) -> dict[str, tuple[int, int]]:
    """A vocabulary from a text file with a term, its weight in host names and its weight elsewhere in each line.

    Empty lines and lines that begin with ``#`` are skipped.  A vocabulary is held by every task, so it should stay below some 100,000 terms.
    """
    lines = [r.value.split() for r in spark.read.text(path).collect()]
    return {line[0].translate(LOWER): (int(line[1]), int(line[2])) for line in lines if line and not line[0].startswith("#")}


class Vocabulary:
    """Finds weighted terms between boundaries."""

    def __init__(self, terms: Mapping[str, tuple[int, int]]):
        self.terms = ahocorasick.Automaton()
        for term, weights in terms.items():
            self.terms.add_word(term, (term, weights))
        if terms:
            self.terms.make_automaton()

    def count(self, host: str, rest: str) -> tuple[int, int]:
        """The numbers of different strict and soft terms in an address of ``host`` and ``rest``."""
        found: dict[str, int] = {}
        text = (host + rest).translate(LOWER)
        for end, (term, weights) in self.terms.iter(text) if len(self.terms) else ():
            start = end - len(term)
            if not (start >= 0 and text[start].isalnum()) and not text[end + 1:end + 2].isalnum():
                found[term] = max(found.get(term, 0), weights[end >= len(host)])
        weights = list(found.values())
        return sum(w >= STRICT for w in weights), weights.count(SOFT)


def filter_urls(pages: DataFrame, rules: list[tuple[str, str, str]], id_col: str = "page_id", url_col: str = "url",
                terms: Mapping[str, tuple[int, int]] = DEFAULT_TERMS) -> DataFrame:
    """Judge every page by its address.

    ``rules`` are ``(verdict, host, path)``; ``terms`` gives each term's weights in host names and elsewhere.  Returns ``page_id, host, path, rule,
    verdict, n_strict, n_soft``: the deciding rule as host and path together, or null, and
    ``allow`` or ``block``.

    A null URL and one without ``://`` have an empty host and path, which no rule fits
    and which are allowed.  Very long URLs are read whole.  Rows are judged one by one, so repeated rows and null ids
    come back as they are; other columns are ignored; an empty table gives an empty one.
    """
    by_host: dict[str, list[tuple[str, str]]] = {}
    for verdict, host, path in rules:
        by_host.setdefault(host, []).append((path, verdict))
    terms = dict(terms)

    def decide(vocabulary: Vocabulary, url: str | None) -> tuple:
        host, path, query = parts(url)
        best, labels = None, host.split(".")
        for k in range(len(labels)):
            name = ".".join(labels[k:])
            for start, verdict in by_host.get(name, ()):
                if path.startswith(start) and (best is None or len(name + start) > len(best[0])):
                    best = name + start, verdict
        n_strict, n_soft = vocabulary.count(host, path + query)
        own = "block" if STRICT * n_strict + SOFT * n_soft >= STRICT else "allow"
        return (host, path, *(best or (None, own)), n_strict, n_soft)

    def judge(batches):
        vocabulary = Vocabulary(terms)
        for batch in batches:
            rows = [decide(vocabulary, url) for url in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(column), kind) for column, kind in zip(
                    zip(*rows) if rows else [[]] * 6, [pa.string()] * 4 + [pa.int32()] * 2))],
                ["page_id", "host", "path", "rule", "verdict", "n_strict", "n_soft"])

    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(judge, f"page_id {id_type}, host string, path string, rule string, verdict string, "
                                  "n_strict int, n_soft int")
