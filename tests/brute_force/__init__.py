"""Row-by-row Python reference implementations of the queries that are hard to express in SQL.

Each takes the data directory, has the same name as its query, and shares no code with the library.
"""

from tests.brute_force import copies, documents, factors, files

BRUTE_FORCE = {
    name: getattr(module, name)
    for module in (copies, documents, factors, files)
    for name in module.__all__
}
