"""Eigenvectors of a symmetric matrix in single precision, refined by matrix products in a higher one."""

from __future__ import annotations

import numpy as np


def _clusters(close: np.ndarray) -> list[np.ndarray]:
    """Runs of neighbouring eigenvalues that can't be told apart yet."""
    edges = np.flatnonzero(~np.diag(close, 1)) + 1
    return [run for run in np.split(np.arange(len(close)), edges) if len(run) > 1]


def refined_eigenvectors(matrix: np.ndarray, most_steps: int = 30) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, falling, and unit eigenvectors (columns) of a symmetric matrix.

    They are right to double precision while eigenvalues differ by a ten-thousandth of the largest or more;
    closer ones leave their vectors an error of about 1e-19 over that share.

    Starts from the eigenvectors that single precision gives.  Each step multiplies matrix and vectors in
    extended precision and corrects every vector by its products with the others (Ogita and Aishima's
    iteration), which about squares the error.  Where eigenvalues are too close for that, the vectors of
    such a cluster are made orthogonal only, and the small matrix that they span, shifted by its mean
    eigenvalue, is solved by itself to turn them the right way.
    """
    size = 2.0 ** np.frexp(float(np.abs(matrix).max(initial=0)))[1]  # a power of two: dividing by it rounds nothing
    a = matrix.astype(np.longdouble) / size
    one = np.eye(len(a), dtype=np.longdouble)
    x = np.linalg.eigh(a.astype(np.float32))[1].astype(np.longdouble)
    for _ in range(most_steps):
        r, s = one - x.T @ x, x.T @ a @ x
        values = np.diag(s) / (1 - np.diag(r))
        order = np.argsort(values)
        x, values, r, s = x[:, order], values[order], r[np.ix_(order, order)], s[np.ix_(order, order)]
        gap = values[None, :] - values[:, None]
        unsure = 2 * (np.linalg.norm((s - np.diag(values)).astype(float)) + np.linalg.norm(a.astype(float)) * np.linalg.norm(r.astype(float)))
        close = np.abs(gap) <= unsure
        step = np.where(close, r / 2, (s + values[None, :] * r) / np.where(close, 1, gap))
        x = x + x @ step
        turned = 0.0
        for run in _clusters(close):
            own = x[:, run]
            small = own.T @ (a @ own - values[run].mean() * own)
            scale = np.abs(small).max()
            if scale > 1e-18:
                turn = np.linalg.eigh((small / scale).astype(float))[1]
                x[:, run] = own @ turn
                turned = max(turned, float(np.abs(np.abs(turn) - np.eye(len(run))).max()))
        if max(float(np.abs(step).max()), turned) < 1e-17:
            break
    x = x / np.sqrt((x * x).sum(0))
    values = np.einsum("ij,ij->j", x, a @ x) * size
    return values[::-1].astype(float), x[:, ::-1].astype(float)
