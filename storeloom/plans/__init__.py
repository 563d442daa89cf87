"""Job plans: the named jobs over a folder of exports, layered builds and merges."""
