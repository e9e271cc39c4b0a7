"""Near-duplicate lines across documents by MinHash, with DataFrame functions only.

A line's shingles are the five characters that start at each of its characters; a shorter line is one
shingle. Lines are near duplicates if the shingle sets have a Jaccard similarity of 0.8 or more. Each
shingle is hashed once; the hash picks one of 25 cells, and each cell keeps its smallest hash. A cell that
stays empty borrows from the next full one, eleven places on at a time. The cells fill a grid of five by
five; a band is a straight line through the grid that takes one cell of each row, wrapped at the edges, in
one of four directions. Lines that agree in all five cells of a band are candidates, and each
candidate pair's similarity is computed exactly. A pair at 0.8 is found with a probability of 0.99, while
texts of one language, which share a few per cent of their shingles, hardly ever meet. Similar lines form
components, of which the first line in the order of document id and line number stays.

Lines in one band are first compared with one of them only: the one that shares the most bands with other
lines, which in a family of variants is the text that they vary. Those that this leaves apart are compared with
another line of each band, drawn by its hash. Both steps grow with the number of lines and not with its square.
Only then is every line outside a band's largest component compared with all others of the band. There, bitmaps
of the shingle sets rule out most pairs before any is formed, and only those that cannot reach the similarity.
Of the others, each component's most alike pair is compared first; pairs that this joins need no comparison. A
band with many lines is compared in blocks, each pair of blocks on its own.

Null and empty texts have no lines, and lines without a word are left alone. Rows that repeat both id and
text count as one document. A document without an id comes first in order. An empty table gives no rows.
A line is held in memory at four bytes a character.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flakeline.llm.components import connected_components
from flakeline.session import discard, materialize

SHINGLE_CHARS = 5
_GRID = 5
_CELLS = _GRID ** 2
_BORROW_STEP = 11
_DIRECTIONS = 4
BANDS = [[_GRID * row + (start + step * row) % _GRID for row in range(_GRID)] for step in range(_DIRECTIONS) for start in range(_GRID)]
# Of lines at the similarity that share a band, one pair in 10,000 agrees in fewer cells. Lines with few shingles vary more.
_AGREEING_CELLS = 13
_FEW_SHINGLES = 50
_WIDE_WORDS = 64
_BLOCK_LINES = 1000
_NEAREST_ROUNDS = 2


def _offsets(chars: Column) -> Column:
    """Where the shingles of a line start, in bytes from 1, given its characters in four bytes each."""
    return F.sequence(F.lit(1), F.greatest(F.length(chars) - 4 * (SHINGLE_CHARS - 1), F.lit(1)), F.lit(4))


def _shingle(chars: Column, offset: Column) -> Column:
    return F.xxhash64(F.substring(chars, offset, F.lit(4 * SHINGLE_CHARS)))


def shingles(line: Column) -> Column:
    """The hashes of a line's character shingles, repeats included."""
    return F.transform(F.array(F.encode(line, "UTF-32")), lambda chars: F.transform(_offsets(chars), lambda at: _shingle(chars, at)))[0]


def _shingle_rows(lines: DataFrame, *kept: str) -> DataFrame:
    """One row (kept columns, shingle) for each shingle of the column ``line``."""
    coded = lines.select(*kept, F.encode("line", "UTF-32").alias("chars"))
    return (coded.select(*kept, "chars", F.explode(_offsets(F.col("chars"))).alias("at"))
            .select(*kept, _shingle(F.col("chars"), F.col("at")).alias("shingle")))


def _lines(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Every line with a word: doc_id, key of the document, line number, the line and its hash."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(id_column, text_column).alias("key"),
                       F.posexplode(F.split(text_column, "\n")).alias("line_no", "line"))
    return rows.where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("hash", F.xxhash64("line"))


def _sketched(lines: DataFrame) -> DataFrame:
    """Each distinct line's number of shingles and the minimum hash of each cell, in one pass."""
    rows = (_shingle_rows(lines.select("hash", "line", F.greatest(F.length("line") - SHINGLE_CHARS + 1, F.lit(1)).alias("size")), "hash", "size")
            .select("hash", "size", F.shiftright("shingle", 32).cast("int").alias("value"), F.pmod("shingle", F.lit(_CELLS)).cast("int").alias("cell")))
    # With a filter, a shingle touches the column that it belongs to and no other.
    sketches = rows.groupBy("hash", "size").agg(*[F.expr(f"min(value) FILTER (WHERE cell = {i}) AS m{i}") for i in range(_CELLS)])
    for distance in (1, 2, 4, 8, 16):
        sketches = sketches.withColumns({f"m{i}": F.coalesce(f"m{i}", f"m{(i + _BORROW_STEP * distance) % _CELLS}") for i in range(_CELLS)})
    return sketches


def _shared_bands(sketches: DataFrame, members: list[list[int]]) -> DataFrame:
    """(band, hash, n) for each of the given bands that n > 1 lines share."""
    keys = [F.xxhash64(F.lit(BANDS.index(cells)), *[f"m{i}" for i in cells]) for cells in members]
    bands = sketches.select("hash", F.explode(F.array(*keys)).alias("band"))
    return bands.join(bands.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "band").select("band", "hash", "n")


def _pivots(shared: DataFrame) -> DataFrame:
    """For each band, the line that meets the most others in all its bands (band, pivot)."""
    reach = shared.groupBy("hash").agg(F.sum("n").alias("reach"))
    return shared.join(reach, "hash").groupBy("band").agg(F.max(F.struct("reach", "hash")).alias("best")).select("band", F.col("best.hash").alias("pivot"))


def _texts(lines: DataFrame, hashes: DataFrame) -> DataFrame:
    """(hash, line), once for each of the given hashes."""
    return materialize(lines.select("hash", "line").join(hashes.distinct(), "hash", "left_semi").groupBy("hash").agg(F.first("line").alias("line")),
                       "line-texts")


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose shingle sets are similar enough: 5 * shared >= 4 * (sizes - shared), in whole numbers."""
    both = (pairs.join(texts.select(F.col("hash").alias("a"), F.col("line").alias("line_a")), "a")
            .join(texts.select(F.col("hash").alias("b"), F.col("line").alias("line_b")), "b"))
    sets = both.select("a", "b", *[F.array_distinct(shingles(F.col(f"line_{end}"))).alias(f"set_{end}") for end in "ab"])
    # Written before it is filtered: a filter would cut both lines into shingles once more.
    compared = materialize(sets.select("a", "b", F.size(F.array_intersect("set_a", "set_b")).alias("shared"),
                                       (F.size("set_a") + F.size("set_b")).alias("sizes")), "line-similarities")
    return compared.where("9 * shared >= 4 * sizes").select("a", "b")


def _may_be_similar(x: str, y: str) -> Column:
    """False for pairs that agree in too few cells to be similar, as far as their cells tell."""
    agreeing = sum((F.col(f"{x}.m{i}") == F.col(f"{y}.m{i}")).cast("int") for i in range(_CELLS))
    return (F.least(f"{x}.size", f"{y}.size") < _FEW_SHINGLES) | (agreeing >= _AGREEING_CELLS)


def _wide_bitmaps(texts: DataFrame) -> DataFrame:
    """Each line's number of distinct shingles and a bitmap of them that is wide enough for long lines, with its number of ones."""
    rows = texts.select("hash", F.explode(F.array_distinct(shingles(F.col("line")))).alias("shingle")).select(
        "hash", F.pmod(F.shiftright("shingle", 9), F.lit(_WIDE_WORDS)).cast("int").alias("word"),
        F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(F.shiftright("shingle", 3), F.lit(64)).cast("int")).alias("bit"))
    words = rows.groupBy("hash", "word").agg(F.bit_or("bit").alias("bits"), F.count("*").alias("n"))
    return words.groupBy("hash").agg(
        F.sum("n").alias("size"), F.sum(F.bit_count("bits")).alias("ones"),
        *[F.expr(f"max(bits) FILTER (WHERE word = {i}) AS wide{i}") for i in range(_WIDE_WORDS)])


def _pairs_across(open_bands: DataFrame) -> DataFrame:
    """Pairs (a, b) of one band and different groups that may be similar, and how alike their bitmaps are.

    ``open_bands`` has the columns band, blocks, main (the band's largest group), hash, group and those of the wide bitmaps.
    """
    open_bands = open_bands.withColumns({f"wide{i}": F.coalesce(f"wide{i}", F.lit(0).cast("long")) for i in range(_WIDE_WORDS)})
    block, others = F.pmod("hash", F.col("blocks")), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    x = open_bands.where("group != main").select("*", block.alias("row"), others.alias("col")).alias("x")
    y = open_bands.select("*", block.alias("col"), others.alias("row")).alias("y")
    same_cell = (F.col("x.band") == F.col("y.band")) & (F.col("x.row") == F.col("y.row")) & (F.col("x.col") == F.col("y.col"))
    common = sum(F.bit_count(F.col(f"x.wide{i}").bitwiseAND(F.col(f"y.wide{i}"))) for i in range(_WIDE_WORDS))
    # A one that only one of the maps has stands for at least one shingle that the other line lacks. So at most spare + common
    # shingles are shared and at least ones - 2 * common are not; similar lines share at least four times as many.
    spare, ones = F.least(F.col("x.size") - F.col("x.ones"), F.col("y.size") - F.col("y.ones")), F.col("x.ones") + F.col("y.ones")
    once = (F.col("x.group") < F.col("y.group")) | (F.col("y.group") == F.col("y.main"))
    return (x.join(y, same_cell & (F.col("x.group") != F.col("y.group")) & once & (9 * common >= 4 * ones - spare))
            .select(F.col("x.hash").alias("a"), F.col("y.hash").alias("b"), F.col("x.group").alias("g"), F.col("y.group").alias("h"),
                    (common / ones).alias("alike")).distinct())


def _still_apart(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose ends are in different groups, with these groups as ``g`` and ``h``."""
    ends = groups.select(F.col("node").alias("a"), F.col("component").alias("of_a")), groups.select(F.col("node").alias("b"), F.col("component").alias("of_b"))
    return (pairs.join(ends[0], "a", "left").join(ends[1], "b", "left")
            .select("a", "b", F.coalesce("of_a", "a").alias("g"), F.coalesce("of_b", "b").alias("h"), "alike").where("g != h"))


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The components that ``links`` make of earlier ones."""
    return connected_components(links.select("a", "b").union(groups.select("node", "component")))


def _join_groups(pairs: DataFrame, groups: DataFrame, texts: DataFrame) -> DataFrame:
    """The components that all similar ``pairs`` make of earlier ones."""
    for _ in range(_NEAREST_ROUNDS):
        if pairs.isEmpty():
            break
        sides = pairs.select("g", "a", "b", "alike").union(pairs.select("h", "a", "b", "alike"))
        nearest = materialize(sides.groupBy("g").agg(F.max(F.struct("alike", "a", "b")).alias("pair")).select("pair.a", "pair.b").distinct(), "nearest-pairs")
        groups = _joined(groups, _similar(nearest, texts))
        rest = materialize(_still_apart(pairs.join(nearest, ["a", "b"], "left_anti"), groups), "pairs-apart")
        discard(pairs, nearest)
        pairs = rest
    if not pairs.isEmpty():
        groups = _joined(groups, _similar(pairs, texts))
    discard(pairs)
    return groups


def _grouped(shared: DataFrame, groups: DataFrame) -> DataFrame:
    """(band, hash, group): a line that is similar to no other one is its own group."""
    return (shared.join(groups, shared["hash"] == groups["node"], "left")
            .select("band", "hash", F.coalesce("component", "hash").alias("group")))


def _similar_to(pairs: DataFrame, sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """The similar ones of the pairs (hash, pivot), as links (a, b)."""
    pairs = materialize(pairs.distinct(), "line-pairs").alias("pair")
    near = materialize(
        pairs.join(sketches.alias("x"), F.col("pair.hash") == F.col("x.hash")).join(sketches.alias("y"), F.col("pair.pivot") == F.col("y.hash"))
        .where(_may_be_similar("x", "y")).select(F.col("pair.hash").alias("a"), F.col("pair.pivot").alias("b")), "line-pairs")
    return _similar(near, texts)


def similar_line_groups(lines: DataFrame) -> DataFrame:
    """Map the hash of every line that is similar to another one to its component (node, component)."""
    every = materialize(_sketched(lines), "line-sketches")
    # One direction at a time, so that the disk holds few bands at once.
    parts = [materialize(_shared_bands(every, BANDS[i:i + _GRID]), "shared-bands") for i in range(0, len(BANDS), _GRID)]
    shared = reduce(DataFrame.unionByName, parts)
    sketches = materialize(every.join(shared.select("hash").distinct(), "hash", "left_semi"), "line-sketches")
    discard(every)
    texts = _texts(lines, sketches.select("hash"))
    # Every line of a band is compared with its pivot, so only the others are left.
    others = materialize(shared.join(_pivots(shared), "band").where("hash != pivot").select("band", "hash", "pivot"), "shared-bands")
    discard(*parts)
    groups = connected_components(_similar_to(others.select("hash", "pivot"), sketches, texts))
    grouped = _grouped(others, groups)
    drawn = grouped.groupBy("band").agg(F.min(F.struct(F.xxhash64("band", "hash"), F.col("hash").alias("pivot"), F.col("group").alias("of"))).alias("drawn"))
    again = grouped.join(drawn.select("band", "drawn.pivot", "drawn.of"), "band").where("group != of").select("hash", "pivot")
    groups = _joined(groups, _similar_to(again, sketches, texts))
    discard(sketches)
    sizes = _grouped(others, groups).groupBy("band", "group").agg(F.count("*").alias("n"))
    mixed = (sizes.groupBy("band").agg(F.max(F.struct("n", "group")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("groups")).where("groups > 1")
             .select("band", F.col("main.group").alias("main"), F.ceil(F.col("n") / _BLOCK_LINES).alias("blocks")))
    opened = materialize(_grouped(others, groups).join(mixed, "band"), "open-groups")
    discard(others)
    wide = materialize(_wide_bitmaps(texts.join(opened.select("hash").distinct(), "hash", "left_semi")), "line-bitmaps")
    across = materialize(_pairs_across(opened.join(wide, "hash")), "line-pairs")
    discard(opened, wide)
    groups = _join_groups(across, groups, texts)
    discard(texts)
    return groups


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """For each document (by ``key``) with lines to drop: their numbers, from 0."""
    lines = _lines(docs, id_column, text_column)
    groups = similar_line_groups(lines)
    places = lines.select("hash", F.struct("doc_id", "key", "line_no").alias("place"))
    placed = materialize(places.join(groups, places["hash"] == groups["node"], "left")
                         .select("place", F.coalesce("component", "hash").alias("group")), "line-places")
    first = placed.groupBy("group").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    return (placed.join(first, "group").where("place != first")
            .groupBy("place.key").agg(F.array_sort(F.collect_set("place.line_no")).alias("dropped")))


def line_report(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id, n_lines, n_dropped and the numbers of the dropped lines."""
    counted = docs.select(F.col(id_column).alias("doc_id"), F.xxhash64(id_column, text_column).alias("key"),
                          F.coalesce(F.size(F.split(text_column, "\n")), F.lit(0)).cast("long").alias("n_lines"))
    none = F.array().cast("array<int>")
    return (counted.join(repeated_lines(docs, id_column, text_column), "key", "left")
            .withColumn("dropped", F.coalesce("dropped", none))
            .select("doc_id", F.greatest("n_lines", F.lit(0)).alias("n_lines"), F.size("dropped").cast("long").alias("n_dropped"), "dropped"))


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without their repeated lines; documents of which no word is left go."""
    dropped = repeated_lines(docs, id_column, text_column).select("key", "dropped")
    rows = docs.select(F.struct("*").alias("doc"), F.xxhash64(id_column, text_column).alias("key"))
    lines = F.split(F.col("doc")[text_column], "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "dropped")
    text = F.array_join(F.transform(kept, lambda i: F.get(lines, i)), "\n")
    changed = F.col("dropped").isNotNull()
    new = F.when(changed, text).otherwise(F.col("doc")[text_column])
    joined = rows.join(dropped, "key", "left").select("doc", changed.alias("changed"), new.alias("new"))
    return (joined.where(~F.col("changed") | F.col("new").rlike(r"[^\x20\x09-\x0D]"))
            .select(*[F.col("new").alias(c) if c == text_column else F.col("doc")[c].alias(c) for c in docs.columns]))
