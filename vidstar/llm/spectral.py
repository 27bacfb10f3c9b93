"""Eigenvectors of a symmetric matrix by spectral divide and conquer.

The polar factor of ``a - shift * I`` has eigenvalue 1 where ``a`` lies above
the shift and -1 below it, which gives the projector onto the upper invariant
subspace. The matrix is split into its parts on both subspaces, and those are
split again until single components are left. Polar factors come from
dynamically weighted Halley steps, at most seven for any condition number.
"""

from __future__ import annotations

import numpy as np

EPS = np.finfo(float).eps


def polar_factor(a: np.ndarray) -> np.ndarray:
    """Orthogonal polar factor of a symmetric matrix without an eigenvalue of zero."""
    size, eye = len(a), np.eye(len(a))
    x = a / np.linalg.norm(a)
    low = EPS / 2  # no larger than the least singular value that counts
    for _ in range(10):
        d = np.cbrt(4 * (1 - low**2) / low**4)
        u = np.sqrt(1 + d) + np.sqrt(8 - 4 * d + 8 * (2 - low**2) / (low**2 * np.sqrt(1 + d))) / 2
        v = (u - 1) ** 2 / 4
        w = u + v - 1
        if w > 100:  # a QR factorisation stays accurate where the inverse below would not
            q, _ = np.linalg.qr(np.vstack([np.sqrt(w) * x, eye]))
            step = v / w * x + (u - v / w) / np.sqrt(w) * q[:size] @ q[size:].T
        else:
            step = v / w * x + (u - v / w) * np.linalg.solve(eye + w * x @ x, x)
        step = (step + step.T) / 2
        moved, x = np.linalg.norm(step - x), step
        low = min(low * (u + v * low**2) / (1 + w * low**2), 1 - EPS)
        if moved < EPS ** (1 / 3) and low > 1 - 1e-8:
            break
    return x


def _subspaces(a: np.ndarray) -> list[np.ndarray] | None:
    """Orthonormal bases of the upper and the lower invariant subspace; None if no shift parts the eigenvalues."""
    size = len(a)
    mean = np.trace(a) / size  # lies between the least and the greatest eigenvalue
    spread = np.linalg.norm(a - mean * np.eye(size)) / np.sqrt(size)
    for move in (0, 0.11, -0.13, 0.29, -0.31, 0.47, -0.53):
        projector = (polar_factor(a - (mean + move * spread) * np.eye(size)) + np.eye(size)) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size and np.linalg.norm(projector @ projector - projector) < 1e-10:
            start, _ = np.linalg.qr(projector @ np.random.default_rng(0).standard_normal((size, rank)))
            basis, _ = np.linalg.qr(projector @ start, mode="complete")
            return [basis[:, :rank], basis[:, rank:]]
    return None


def leading_components(a: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` greatest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns.

    Only subspaces that can hold one of them are split. Within a subspace on
    which the matrix is a multiple of the identity, any orthonormal basis will do.
    """
    values, vectors = [], []
    enough = len(a) * EPS * np.linalg.norm(a)
    waiting = [(a, np.eye(len(a)))]
    while waiting and len(values) < count:
        part, basis = waiting.pop()
        diagonal = np.diag(part)
        parts = None
        if np.linalg.norm(part - np.diag(diagonal)) > enough:
            parts = _subspaces(part)
        if parts is None:
            order = np.argsort(-diagonal, kind="stable")
            values.extend(diagonal[order])
            vectors.extend(basis[:, order].T)
            continue
        for own in reversed(parts):  # the upper one is taken next
            inner = own.T @ part @ own
            waiting.append(((inner + inner.T) / 2, basis @ own))
    return np.array(values[:count]), np.array(vectors[:count]).reshape(-1, len(a)).T
