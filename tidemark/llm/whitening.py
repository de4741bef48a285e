"""Whitening of embeddings along their strongest directions, found by a Jacobi-Davidson iteration.

The covariance matrix is never built.  Each step multiplies it with a few vectors in one pass over
the centred data; small problems in a subspace of such vectors are solved where the job is started.
"""

from __future__ import annotations

from typing import Callable, Iterator, NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import cut_lineage
from tidemark.session import ship_by_value

ship_by_value(__name__)

# Vectors handled at a time in a task; vectors multiplied beside the wanted ones; passes per correction equation.
BLOCK, GUARDS, INNER_STEPS = 4096, 4, 6
# Widest subspace before it is cut back to its best vectors, as a multiple of the vectors multiplied at a time.
WIDTH = 6
# A residual counts as double precision below this share of the largest eigenvalue.
PRECISION = 1e-13


class Fit(NamedTuple):
    """Statistics of the distinct vectors: their number, sums per dimension, variance along the leading directions."""

    n: int
    sums: list[int]
    values: np.ndarray
    directions: np.ndarray
    trace: float
    identity_error: float


def steps(vector: str | Column, scale: int) -> Column:
    """A vector's entries in whole steps of ``1 / scale``; null if it is null, empty or has null or non-finite entries."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return F.when(finite & (F.size(vector) > 0), F.transform(vector, lambda c: F.floor(c.cast("double") * scale)))


def orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Unit vectors that span what ``new`` adds to an orthonormal basis."""
    out = basis
    for column in new.T:
        size = np.linalg.norm(column)
        for _ in range(3):
            column = column - out @ (out.T @ column)
        left = np.linalg.norm(column)
        if left > 1e-10 * size:
            out = np.column_stack((out, column / left))
    return out[:, basis.shape[1] :]


def solve_corrections(
    multiply: Callable[[np.ndarray], np.ndarray], residuals: np.ndarray, shifts: np.ndarray, pairs: np.ndarray, locked: np.ndarray
) -> np.ndarray:
    """MINRES on ``(I - QQ')(V - shift)(I - QQ') t = -residual``, all columns side by side.

    ``Q`` holds the locked vectors and the column's own approximate one, in ``pairs``.  Every step
    costs one multiplication for all columns together.
    """

    def project(x: np.ndarray) -> np.ndarray:
        x = x - locked @ (locked.T @ x)
        return x - pairs * (pairs * x).sum(axis=0)

    def over(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return np.divide(a, b, out=np.zeros(np.broadcast(a, b).shape), where=b > 0)

    v = project(-residuals)
    beta = eta = np.linalg.norm(v, axis=0)
    v, before = over(v, beta), np.zeros_like(v)
    solution, w, w_before = np.zeros_like(v), np.zeros_like(v), np.zeros_like(v)
    cos = cos_before = np.ones_like(beta)
    sin = sin_before = np.zeros_like(beta)
    for _ in range(INNER_STEPS):
        p = project(multiply(v) - shifts * v)
        alpha = (v * p).sum(axis=0)
        p = p - alpha * v - beta * before
        length = np.linalg.norm(p, axis=0)
        delta = cos * alpha - cos_before * sin * beta
        rho = np.hypot(delta, length)
        w, w_before = over(v - sin_before * beta * w_before - (sin * alpha + cos_before * cos * beta) * w, rho), w
        cos, cos_before, sin, sin_before = over(delta, rho), cos, over(length, rho), sin
        solution = solution + cos * eta * w
        eta = -sin * eta
        v, before, beta = over(p, length), v, length
    return solution


def leading_pairs(multiply: Callable[[np.ndarray], np.ndarray], size: int, wanted: int, trace: float) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues of a symmetric matrix without negative ones, and their unit eigenvectors as columns.

    ``multiply`` gives the matrix's products with columns.  Pairs are locked from the largest value
    down once their residual reaches double precision; later steps stay orthogonal to them.  Values
    that are zero but for rounding are left out.
    """
    wanted = min(wanted, size)
    side = min(size, wanted + GUARDS)
    locked, values = np.zeros((size, 0)), []
    basis = orthonormal(np.random.default_rng(0).standard_normal((size, side)), locked)
    products, best, stalled = multiply(basis), np.inf, 0
    while len(values) < wanted:
        small = basis.T @ products
        theta, turn = np.linalg.eigh((small + small.T) / 2)
        theta, turn = theta[::-1], turn[:, ::-1]
        basis, products = basis @ turn, products @ turn
        top = min(side, basis.shape[1])
        residuals = products[:, :top] - theta[:top] * basis[:, :top]
        residuals -= locked @ (locked.T @ residuals)
        sizes, scale = np.linalg.norm(residuals, axis=0), max([*values[:1], theta[0]])
        if scale <= 1e-14 * trace:
            break
        whole = basis.shape[1] + len(values) == size
        stalled = 0 if sizes[0] < best / 2 else stalled + 1
        best = min(best, sizes[0])
        if sizes[0] <= PRECISION * scale or whole or stalled > 3 and sizes[0] <= 100 * PRECISION * scale:
            values.append(theta[0])
            locked = np.column_stack((locked, basis[:, 0]))
            basis, products, best, stalled = basis[:, 1:], products[:, 1:], np.inf, 0
            if basis.shape[1]:
                continue
            basis = orthonormal(np.random.default_rng(len(values)).standard_normal((size, side)), locked)[:, : size - len(values)]
            if not basis.shape[1]:
                break
            products = multiply(basis)
            continue
        if basis.shape[1] > (WIDTH - 1) * side:
            basis, products = basis[:, : 2 * side], products[:, : 2 * side]
        # far from a solution, a shift above all values leads to the largest ones; close to it, the pair's own value
        near = sizes < 0.1 * np.abs(theta[:top] - np.append(theta[1:top], theta[top - 1] - sizes[top - 1]))
        shifts = np.where(near, theta[:top], theta[0] + sizes[0])
        new = solve_corrections(multiply, residuals, shifts, basis[:, :top], locked)
        new = orthonormal(new, np.column_stack((locked, basis)))
        if not new.shape[1]:
            new = orthonormal(np.random.default_rng(basis.shape[1]).standard_normal((size, 1)), np.column_stack((locked, basis)))
        basis, products = np.column_stack((basis, new)), np.column_stack((products, multiply(new)))
    values = np.array(values)
    kept = values > 1e-14 * trace
    order = np.argsort(-values[kept], kind="stable")
    locked = locked[:, kept][:, order]
    return values[kept][order], locked * np.where(locked[np.abs(locked).argmax(axis=0), range(locked.shape[1])] < 0, -1.0, 1.0)


def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Blocks of vectors of one length, in the smallest whole numbers that hold them."""
    for batch in batches:
        for length, vectors in batch["x"].groupby(batch["x"].map(len)):
            for at in range(0, len(vectors), BLOCK):
                block = np.stack(vectors.iloc[at : at + BLOCK].to_list())
                kind = np.result_type(np.min_scalar_type(block.min()), np.min_scalar_type(block.max()), np.int16)
                kind = kind if kind.kind == "i" else np.dtype(np.int64)
                yield pd.DataFrame({"length": [length], "kind": [kind.str], "block": [block.astype(kind).tobytes()]})


def fit(vectors: DataFrame, components: int) -> Fit | None:
    """Statistics of the distinct vectors of column ``x``; None without any.

    Where lengths differ, the most frequent one counts (of equally frequent ones the greatest).
    """
    blocks = cut_lineage(vectors.select("x").distinct().mapInPandas(pack, "length int, kind string, block binary"))
    width = F.when(F.col("kind").endswith("i2"), 2).when(F.col("kind").endswith("i4"), 4).otherwise(8)
    lengths = blocks.groupBy("length").agg(F.sum(F.octet_length("block") / (width * F.col("length"))).cast("long").alias("n"))
    first = lengths.orderBy(F.desc("n"), F.desc("length")).first()
    if first is None:
        return None
    size, n = first["length"], first["n"]
    # a task sends a few numbers per dimension and pass, so the tasks follow the cores, not the data
    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    blocks = blocks.filter(F.col("length") == size).select("kind", "block").coalesce(tasks)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(size, object)
        for batch in batches:
            for kind, block in zip(batch["kind"], batch["block"]):
                x = np.frombuffer(block, kind).reshape(-1, size)
                total += x.sum(axis=0, dtype=object if x.itemsize == 8 else np.int64).astype(object)
        yield pd.DataFrame({"sums": [[str(v) for v in total]]})

    per_task = blocks.mapInPandas(sums, "sums array<string>").collect()
    exact = [sum(int(r["sums"][d]) for r in per_task) for d in range(size)]
    mean = np.array([s / n for s in exact])

    def multiply(columns: np.ndarray) -> np.ndarray:
        """Covariance times columns; ``trace`` when given none."""

        def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((size, columns.shape[1]) if columns.size else 1)
            for batch in batches:
                for kind, block in zip(batch["kind"], batch["block"]):
                    x = np.frombuffer(block, kind).reshape(-1, size) - mean
                    total += x.T @ (x @ columns) if columns.size else (x * x).sum()
            yield pd.DataFrame({"part": [total.tobytes()]})

        parts = [np.frombuffer(r["part"]) for r in blocks.mapInPandas(part, "part binary").collect()]
        return np.sum(parts, axis=0).reshape(-1, max(1, columns.shape[1])) / n

    trace = float(multiply(np.zeros((size, 0)))[0, 0])
    values, directions = leading_pairs(multiply, size, components, trace)
    error = 0.0
    if len(values):
        scaled = directions / np.sqrt(values)
        error = float(np.abs(scaled.T @ multiply(scaled) - np.eye(len(values))).max())
    return Fit(n, exact, values, directions, trace, error)


def deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Exact squared distance of ``n * x`` from the sums; null where it exceeds a long."""
    rough = ((n * x.astype(float) - np.array(sums, float)) ** 2).sum(axis=1)
    if rough.max(initial=0) < 2**62 and max(map(abs, sums)) < 2**62:
        return ((n * x - np.array(sums, np.int64)) ** 2).sum(axis=1).tolist()
    exact = (sum((n * int(v) - s) ** 2 for v, s in zip(row, sums)) for row in x)
    return [v if v < 2**63 else None for v in exact]


def whiten(rows: DataFrame, vector: str = "embedding", components: int = 4, scale: int = 256) -> DataFrame:
    """Coordinates of every vector along the leading directions, scaled to variance one.

    Entries are first rounded down to steps of ``1 / scale``.  Means and variances are those of the
    distinct vectors, so copies don't pull the directions.  Returns one line per row and component:
    ``row`` (the input's columns as they are), ``component`` (from 1, by falling variance), ``n``
    (distinct vectors), ``deviation`` (squared distance of ``n * x`` from the sums over the distinct
    vectors, null beyond a long), ``whitened``, ``explained`` (share of all variance) and
    ``identity_error`` (largest difference between the covariance of the result and the identity).

    Vectors that are null, empty, hold null or non-finite entries or have another length than most
    are left out; so are directions without variance.  Repeated rows each get their lines.
    """
    packed = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), steps(F.col(f"`{vector}`"), scale).alias("x"))
    found = fit(packed.filter("x is not null"), components)
    kind = packed.schema["row"].dataType.simpleString()
    if found is None or not len(found.values):
        empty = f"row {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
        return rows.sparkSession.createDataFrame([], empty)
    n, sums, values, directions, trace, error = found
    mean, scaled = np.array([s / n for s in sums]), directions / np.sqrt(values)

    @F.pandas_udf("deviation long, whitened array<double>")
    def place(vectors: pd.Series) -> pd.DataFrame:
        x = np.stack(vectors.to_list()) if len(vectors) else np.zeros((0, len(sums)), np.int64)
        return pd.DataFrame({"deviation": pd.array(deviations(x, n, sums), "Int64"), "whitened": list((x - mean) @ scaled)})

    shares = F.array(*[F.lit(float(v / trace)) for v in values])
    return (
        packed.filter(F.size("x") == len(sums))
        .select("row", place("x").alias("at"))
        .select("row", "at.deviation", F.posexplode("at.whitened").alias("place", "whitened"))
        .select(
            "row",
            (F.col("place") + 1).alias("component"),
            F.lit(n).cast("long").alias("n"),
            "deviation",
            "whitened",
            F.get(shares, F.col("place")).alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
