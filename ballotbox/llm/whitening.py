"""Whitening of vectors by their leading principal components.

The components are found by Chebyshev-filtered subspace iteration. The covariance V is never
formed: each step is a pass over the centred vectors that multiplies V by a narrow block. A
polynomial in V damps the part of the spectrum that isn't wanted; QR and a Rayleigh-Ritz step
then turn the block into estimates of eigenvectors, until their residuals certify them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotbox.llm.tables import stored
from ballotbox.llm.vectors import integers, matrix, parts, summed

MOST = 1 << 36  # in size of an entry, so that sums over very many vectors fit a long

Product = Callable[[np.ndarray], np.ndarray]


def least_eigenvalue(product: Product, width: int, draw: np.random.Generator, steps: int = 8) -> float:
    """A lower bound of the spectrum, from a few Lanczos steps."""
    own = draw.standard_normal((width, 1))
    basis, after = [own / np.linalg.norm(own)], 0.0
    for _ in range(min(steps, width)):
        new = product(basis[-1])
        for _ in range(2):
            for known in basis:
                new = new - known * (known.T @ new)
        after = np.linalg.norm(new)
        if after < 1e-12 or len(basis) == min(steps, width):
            break
        basis.append(new / after)
    block = np.hstack(basis)
    values = np.linalg.eigvalsh(block.T @ product(block))
    return max(0.0, float(values[0] - after))


def damped(product: Product, block: np.ndarray, low: float, cut: float, top: float,
           degree: int) -> np.ndarray:
    """Apply a Chebyshev polynomial that stays small from ``low`` to ``cut`` and grows towards ``top``."""
    half = max((cut - low) / 2, 1e-3 * top)
    middle = cut - half
    first = scale = half / (top - middle)
    before, block = block, (product(block) - middle * block) * (first / half)
    for _ in range(degree - 1):
        after = 1 / (2 / first - scale)
        before, block = block, (product(block) - middle * block) * (2 * after / half) - before * (scale * after)
        scale = after
    return block


def principal_components(product: Product, width: int, count: int, degree: int = 8,
                         error: float = 1e-13, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their unit eigenvectors as columns.

    ``product`` multiplies the matrix by a block of columns. Ends once all residuals are within
    ``error`` of the largest eigenvalue, or when rounding keeps them from falling further.
    """
    draw = np.random.default_rng(seed)
    size = min(width, 3 * count)
    block = np.linalg.qr(draw.standard_normal((width, size)))[0]
    low, last = None, np.inf
    while True:
        image = product(block)
        inner = block.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        residual = np.linalg.norm(image - block * values, axis=0)[:count].max()
        small = residual <= error * values[0]
        if small or size == width or (residual > last / 2 and residual <= 1e3 * error * values[0]):
            return values[:count], block[:, :count]
        last = residual
        if low is None:
            low = least_eigenvalue(product, width, draw)
        block = np.linalg.qr(damped(product, block, low, values[-1], values[0], degree))[0]


def whiten(vectors: DataFrame, count: int = 16, scale: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Project the rows of ``vectors`` (``vec_id``, ``embedding``) on ``count`` whitened components.

    Entries become x = floor(scale * entry) + offset. The ``n`` distinct vectors x give mean,
    covariance and components, numbered from 1 by falling eigenvalue. Returns for each row and
    component ``vec_id``, ``component``, ``n``, ``deviation`` (sum of (n * x - sum of x)^2, null
    where a long can't hold it), ``whitened``, ``explained`` (share of the whole variance) and
    ``identity_error``, by how much the covariance of ``whitened`` differs from the identity.

    Vectors that are null or empty, that hold a null or non-finite entry, or of another length
    than most aren't returned. Each repeated row is. A component without variance isn't a
    component: equal vectors alone give no rows. Other columns don't matter.
    """
    rows = integers(vectors, scale, offset, MOST)
    sizes = rows.groupBy(F.size("x").alias("n")).count().where("n > 0").orderBy(F.desc("count"), "n").first()
    width = sizes.n if sizes else 1
    rows = rows.where(F.size("x") == width)
    fit = stored(rows.select("x").distinct(), "distinct-vectors")
    kinds = ("vec_id " + rows.schema["vec_id"].dataType.simpleString() + ", component int, n long, "
             "deviation long, whitened double, explained double, identity_error double")
    n = fit.count()
    sums = summed(fit, width, (width, 1), lambda x: x.sum(axis=0)[:, None], whole=True)[:, 0]
    floor, rest = sums // max(n, 1), sums % max(n, 1) / max(n, 1)

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - floor) - rest

    def product(block: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            x = centred(x)
            return x.T @ (x @ block)

        return summed(fit, width, block.shape, part) / n

    variance = summed(fit, width, (width, 1), lambda x: (centred(x) ** 2).sum(axis=0)[:, None]).sum() / max(n, 1)
    if not variance:
        return rows.sparkSession.createDataFrame([], kinds)
    values, components = principal_components(product, width, min(count, width))
    held = values > 1e-12 * variance
    values, components = values[held], components[:, held]
    count, divided = len(values), components / np.sqrt(values)

    def covariance(x: np.ndarray) -> np.ndarray:
        x = centred(x) @ divided
        return x.T @ x

    difference = float(np.abs(summed(fit, width, (count, count), covariance) / n - np.eye(count)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in parts(batches):
            x = matrix(batch, width)
            # Sums of 64 bits are exact whenever the result fits, whatever happens on the way.
            exact = ((n * x - sums) ** 2).sum(axis=1)
            fits = n ** 2 * (centred(x) ** 2).sum(axis=1) < 2.0 ** 63
            line = np.repeat(np.arange(len(x)), count)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(line)),
                 pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(line), n)), pa.array(exact[line], mask=~fits[line]),
                 pa.array((centred(x) @ divided).ravel()),
                 pa.array(np.tile(values / variance, len(x))), pa.array(np.full(len(line), difference))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, kinds)
