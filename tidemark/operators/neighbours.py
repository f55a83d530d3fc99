"""The most similar vectors of every vector, by cosine.

Comparing all vectors with each other takes the square of their number, so they are put into
cells first: some vectors serve as pivots, and each vector lies in the cell of the pivot most
like it.  A vector is compared with those in the cells nearest to it.  How many cells that takes
is measured: for a sample of vectors the true neighbours are found among all others, and enough
cells are visited to hold nearly all of them.  A table that fits one cell is compared in full.

Vectors that point the same way are compared once, however many there are.  Cells are gathered in
tiles, so that a vector travels once for all cells of a tile that it visits, and large tiles are cut
into blocks that meet in tasks of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import persist

#: Vectors in a cell, on average, and the most cells for vectors of one length.
CELL_ROWS = 2_000
MAX_CELLS = 8_192
#: Vectors whose true neighbours are looked up to choose the number of cells visited.
TUNING_ROWS = 200
#: Share of the true neighbours that the visited cells must hold.
RECALL = 0.98
#: Vectors on either side of one comparison.
BLOCK_ROWS = 10_000
#: Similarities held at once by a task.
HELD = 4_000_000
#: Components of a direction are compared in steps of this size; similarities are rounded alike.
STEP_BITS = 40
DIGITS = 12


def unusable_reason(vector: str) -> Column:
    """Why a vector has no direction, or null if it has one."""
    v = F.col(f"`{vector}`")
    return (F.when(v.isNull(), "missing").when(F.size(v) == 0, "empty")
            .when(F.exists(v, lambda x: x.isNull()), "null element")
            .when(F.exists(v, lambda x: F.isnan(x) | (F.abs(x) == float("inf"))), "not finite")
            .when(F.forall(v, lambda x: x == 0), "all zeros"))


def _directions(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``id, length, unit`` and two hashes, ``a`` and ``b``, that name the direction."""
    v = F.col(f"`{vector}`").cast("array<double>")
    df = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.size(v).alias("length"), v.alias("v"))
    # A divisor is repeated for each component, as it would be worked out anew for each inside a lambda.
    divided = lambda by: F.zip_with("v", F.array_repeat(by, F.col("length")), lambda x, y: x / y)
    # Dividing by the largest component first keeps the squares within range.
    df = df.withColumn("v", divided(F.array_max(F.transform("v", F.abs))))
    df = df.withColumn("unit", divided(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))))
    steps = F.transform("unit", lambda x: F.floor(x * F.lit(float(2**STEP_BITS)) + 0.5))
    return df.select("id", "length", "unit", F.xxhash64(F.lit(1), steps).alias("a"), F.xxhash64(F.lit(2), steps).alias("b"))


def _by_length(batch: pd.DataFrame) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    for length, rows in batch.groupby("length"):
        yield length, rows, np.stack(rows["unit"].to_numpy())


def _closest(similar: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` largest values of each row; of equal ones the first columns."""
    if similar.shape[1] > k:
        bound = np.partition(similar, -k, axis=1)[:, -k]
        row, column = np.nonzero(similar >= bound[:, None])
    else:
        row, column = (x.ravel() for x in np.indices(similar.shape))
    order = np.lexsort((column, -similar[row, column], row))
    row, column = row[order], column[order]
    kept = (np.arange(len(row)) - np.searchsorted(row, row) < k) & (similar[row, column] > -np.inf)
    return row[kept], column[kept]


def _compare(left: pd.DataFrame, right: pd.DataFrame, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The ``k`` vectors of ``right`` most like each of ``left``, but not itself: rows of both, and similarity."""
    if not len(left) or not len(right):
        return
    others, ids = np.stack(right["unit"].to_numpy()), right["id"].to_numpy()
    step = max(1, HELD // len(right))
    for at in range(0, len(left), step):
        some = left.iloc[at : at + step]
        similar = np.clip(np.round(np.stack(some["unit"].to_numpy()) @ others.T, DIGITS), -1, 1)
        similar[some["id"].to_numpy()[:, None] == ids] = -np.inf
        row, column = _closest(similar, k)
        yield row + at, column, similar[row, column]


class Cells:
    """Pivots for each length of vectors, the sizes of their cells, and how many cells are visited."""

    def __init__(self, pivots: dict[int, np.ndarray]):
        self.pivots = pivots
        self.sizes = {length: np.zeros(len(p), np.int64) for length, p in pivots.items()}
        self.visits = dict.fromkeys(pivots, 1)
        self.tiles: dict[int, np.ndarray] = {}

    def nearest_first(self, length: int, units: np.ndarray) -> np.ndarray:
        return np.argsort(-np.round(units @ self.pivots[length].T, DIGITS), axis=1, kind="stable")

    def visited(self, length: int, units: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Row and cell of each visit; cells are added until they hold ``k`` other vectors."""
        cells = self.nearest_first(length, units)
        sizes = self.sizes[length][cells]
        before = np.cumsum(sizes, axis=1) - sizes
        row, turn = np.nonzero(((np.arange(cells.shape[1]) < self.visits[length]) | (before <= k)) & (sizes > 0))
        return row, cells[row, turn]

    def gather(self, rows: int) -> None:
        """Put cells that lie alike to the first pivot into tiles of about ``rows`` vectors."""
        for length, pivots in self.pivots.items():
            order = np.argsort(-np.round(pivots @ pivots[0], DIGITS), kind="stable")
            sizes = self.sizes[length][order]
            self.tiles[length] = np.empty(len(order), np.int64)
            self.tiles[length][order] = (np.cumsum(sizes) - sizes) // rows


def _pivots(kinds: DataFrame, cell_rows: int, max_cells: int) -> Cells:
    """Pivots picked by hash, in proportion to the number of directions of each length."""
    wanted = {r["length"]: min(max_cells, -(-r["count"] // cell_rows)) for r in kinds.groupBy("length").count().collect()}
    turn = F.row_number().over(Window.partitionBy("length").orderBy("a", "b"))
    picked = kinds.select("length", "unit", turn.alias("turn")).where(F.col("turn") <= max(wanted.values(), default=0))
    found: dict[int, list] = {length: [] for length in wanted}
    counts = kinds.sparkSession.createDataFrame(list(wanted.items()), "length int, cells int")
    for r in picked.join(F.broadcast(counts), "length").where("turn <= cells").orderBy("length", "turn").collect():
        found[r["length"]].append(r["unit"])
    return Cells({length: np.array(units) for length, units in found.items()})


def _needed_visits(placed: DataFrame, cells: Cells, k: int, rows: int, recall: float) -> dict[int, int]:
    """For each length, how many cells hold the share ``recall`` of a sample's true neighbours."""
    several = [length for length, p in cells.pivots.items() if len(p) > 1]
    if not several:
        return {}
    # Picked by the other hash, so that the sample isn't made of pivots.
    turn = F.row_number().over(Window.partitionBy("length").orderBy("b", "a"))
    sample = (placed.where(F.col("length").isin(several)).select("id", "length", "unit", turn.alias("turn"))
              .where(F.col("turn") <= rows).drop("turn").toPandas())
    asked = {length: some.reset_index(drop=True) for length, some in sample.groupby("length")}

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, some in batch.groupby("length"):
                for row, column, similar in _compare(asked[length], some, k) if length in asked else ():
                    yield pd.DataFrame({"length": length, "row": row, "away": -similar, "id": some["id"].to_numpy()[column],
                                        "cell": some["cell"].to_numpy()[column]})

    best = F.row_number().over(Window.partitionBy("length", "row").orderBy("away", "id"))
    true = (placed.select("id", "length", "unit", "cell").mapInPandas(find, "length int, row int, away double, id long, cell int")
            .withColumn("best", best).where(F.col("best") <= k).toPandas())
    needed = {}
    for length, some in true.groupby("length"):
        order = cells.nearest_first(length, np.stack(asked[length]["unit"].to_numpy()))
        turns = (order[some["row"]] == some["cell"].to_numpy()[:, None]).argmax(axis=1)
        needed[length] = int(np.quantile(turns, recall, method="higher")) + 1
    return needed


def nearest_vectors(df: DataFrame, key: str, vector: str, path: str, *, k: int = 10, cell_rows: int = CELL_ROWS,
                    max_cells: int = MAX_CELLS, tuning_rows: int = TUNING_ROWS, recall: float = RECALL,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id, neighbour, similarity, rank`` for the ``k`` vectors most like each one.

    ``key`` is a distinct whole number for each row; only vectors of equal length are compared,
    and smaller keys win ties.  Vectors without a direction (see :func:`unusable_reason`) are left
    out.  Every vector gets ``k`` neighbours, or all others if there are fewer; about the share
    ``recall`` of them are the true ones.  Intermediate tables are written below ``path``.
    """
    usable = df.where(unusable_reason(vector).isNull())
    rows = persist(_directions(usable, key, vector), f"{path}/directions")
    # One row for each direction, with the keys that can be among anyone's neighbours.
    turn = F.row_number().over(Window.partitionBy("a", "b").orderBy("id"))
    kinds = (rows.withColumn("turn", turn).where(F.col("turn") <= k + 1).groupBy("a", "b")
             .agg(F.min_by(F.struct("id", "length", "unit"), "id").alias("first"), F.collect_list("id").alias("ids"))
             .select("a", "b", "first.*", "ids"))
    kinds = persist(kinds, f"{path}/kinds")
    cells = _pivots(kinds, cell_rows, max_cells)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, some, units in _by_length(batch):
                yield some.assign(cell=cells.nearest_first(length, units)[:, 0])

    vectors = "a long, b long, id long, length int, unit array<double>, cell int"
    placed = persist(kinds.drop("ids").mapInPandas(place, vectors), f"{path}/placed")
    for r in placed.groupBy("length", "cell").count().collect():
        cells.sizes[r["length"]][r["cell"]] = r["count"]
    cells.visits |= _needed_visits(placed, cells, k, tuning_rows, recall)
    cells.gather(block_rows)

    def travel(length: int, units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, tile and cell of each visit, sorted, and where the visits to another tile begin."""
        row, cell = cells.visited(length, units, k)
        tile = cells.tiles[length][cell]
        order = np.lexsort((cell, tile, row))
        row, tile, cell = row[order], tile[order], cell[order]
        return row, tile, cell, np.flatnonzero(np.diff(row, prepend=-1) | np.diff(tile, prepend=-1))

    def count_visits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, _, units in _by_length(batch):
                _, _, cell, starts = travel(length, units)
                wide = len(cells.pivots[length])
                yield pd.DataFrame({"length": length, "cell": np.arange(wide), "tile": cells.tiles[length],
                                    "visits": np.bincount(cell, minlength=wide), "travels": np.bincount(cell[starts], minlength=wide)})

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, some, units in _by_length(batch):
                row, tile, cell, starts = travel(length, units)
                ends = np.append(starts[1:], len(row))
                for at in range(0, len(starts), block_rows):
                    first, last = starts[at : at + block_rows], ends[at : at + block_rows]
                    yield some.iloc[row[first]].assign(tile=tile[first], cells=[cell[i:j] for i, j in zip(first, last)])

    def compare(visitors: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        """The nearest of a tile's vectors for each visitor, from the cells that it visits."""
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if len(visitors):
            visitor = np.repeat(np.arange(len(visitors)), visitors["cells"].map(len))
            visited = np.concatenate(visitors["cells"].to_numpy())
            for cell, own in held.sort_values("id").groupby("cell"):
                here = visitor[visited == cell]
                for row, column, similar in _compare(visitors.iloc[here], own, k):
                    found.append((here[row], own["id"].to_numpy()[column], -similar))
        row, near, away = map(np.concatenate, zip(*found))
        order = np.lexsort((near, away, row))
        row, near, away = row[order], near[order], away[order]
        kept = np.arange(len(row)) - np.searchsorted(row, row) < k
        row = row[kept]
        return pd.DataFrame({"a": visitors["a"].to_numpy()[row], "b": visitors["b"].to_numpy()[row], "near": near[kept], "away": away[kept]})

    # Both sides of a large tile are cut into blocks; every two blocks meet in one group.
    visits = placed.select("length", "unit").mapInPandas(count_visits, "length int, cell int, tile int, visits long, travels long")
    blocks = persist(visits.groupBy("length", "cell", "tile").agg(F.sum("visits").alias("visits"), F.sum("travels").alias("travels"))
                     .join(placed.groupBy("length", "cell").count(), ["length", "cell"]), f"{path}/blocks")
    # A tile is at most a cell larger than a block, which isn't worth another one.
    parts = lambda c: F.greatest(F.round(F.sum(c) / block_rows), F.lit(1)).cast("long")
    tiles = persist(blocks.groupBy("length", "tile").agg(parts("travels").alias("lefts"), parts("count").alias("rights")), f"{path}/tiles")

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        """Each vector in a block of its side, once for each block of the other side."""
        return (side.join(F.broadcast(tiles), ["length", "tile"]).withColumn(own[:-1], F.pmod("a", own))
                .withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))).drop("lefts", "rights"))

    meeting = ["length", "tile", "left", "right"]
    visitors = placed.drop("cell").mapInPandas(visit, "a long, b long, id long, length int, unit array<double>, tile int, cells array<int>")
    held = placed.join(F.broadcast(blocks.select("length", "cell", "tile")), ["length", "cell"])
    near = (dealt(visitors, "lefts", "rights").groupBy(*meeting).cogroup(dealt(held, "rights", "lefts").groupBy(*meeting))
            .applyInPandas(compare, "a long, b long, near long, away double"))
    best = F.row_number().over(Window.partitionBy("a", "b").orderBy("away", "near"))
    near = near.withColumn("best", best).where(F.col("best") <= k).drop("best")
    # A direction's own rows are neighbours of each other.
    near = near.unionByName(kinds.select("a", "b", F.col("id").alias("near"), F.lit(-1.0).alias("away")))
    told = near.join(kinds.select(F.col("id").alias("near"), "ids"), "near").select("a", "b", "away", F.explode("ids").alias("id"))
    told = told.groupBy("a", "b").agg(F.slice(F.sort_array(F.collect_list(F.struct("away", "id"))), 1, k + 1).alias("near"))
    own = rows.select("id", "a", "b").join(told, ["a", "b"])
    return (own.select("id", F.posexplode(F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, k)))
            .select("id", F.col("col.id").alias("neighbour"), (F.lit(0.0) - F.col("col.away")).alias("similarity"),
                    (F.col("pos") + 1).alias("rank")))
