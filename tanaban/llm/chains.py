"""Forward-backward recursions over many sequences of different lengths at once (numpy)."""

from __future__ import annotations

import numpy as np


def in_step(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The sequences from long to short, and how many of them are longer than each step."""
    order = np.argsort(-lengths, kind="stable")
    steps = np.arange(lengths[order[0]] if len(order) else 0)
    return order, len(lengths) - np.searchsorted(lengths[order][::-1], steps, side="right")


def _laid_out(offsets: np.ndarray, lengths: np.ndarray):
    """The positions of all sequences by step, the longest sequence first in each, so that a
    step is one slice; and the bounds of these slices."""
    order, active = in_step(lengths)
    ends = np.cumsum(active)
    step = np.repeat(np.arange(len(active)), active)
    rank = np.arange(len(step)) - (ends - active)[step]
    return order, offsets[order][rank] + step, list(zip((ends - active).tolist(), ends.tolist()))


def marginals(emit: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, start: np.ndarray, move: np.ndarray):
    """State probabilities of each position, expected moves between states, and the log of
    each sequence's total weight.

    `emit` has a row of state weights for each position of all sequences, which begin at
    `offsets` and have at least one position; `start` has a row for each sequence."""
    order, at, slices = _laid_out(offsets, lengths)
    weight = np.ascontiguousarray(emit[at].T)
    state, scale = np.empty_like(weight), np.empty(len(emit))
    a = start[order].T
    for lo, hi in slices:
        a = (move.T @ a[:, : hi - lo] if lo else a) * weight[:, lo:hi]
        s = a.sum(axis=0)
        a /= s
        state[:, lo:hi], scale[lo:hi] = a, s
    weight /= scale
    moves = np.zeros_like(move)
    following = np.empty((len(move), 0))
    for lo, hi in reversed(slices):
        n = following.shape[1]
        moves += state[:, lo : lo + n] @ following.T
        b = move @ following
        state[:, lo : lo + n] *= b
        following = weight[:, lo:hi]
        following[:, :n] *= b
    found, scales = np.empty_like(emit), np.empty(len(emit))
    found[at], scales[at] = state.T, scale
    return found, moves * move, np.add.reduceat(np.log(scales), offsets)


def log_likelihood(codes: np.ndarray, offsets: np.ndarray, lengths: np.ndarray, start: np.ndarray, move: np.ndarray, emit: np.ndarray):
    """Natural log of each whole sequence's probability; `emit` has a row for each code."""
    order, at, slices = _laid_out(offsets, lengths)
    codes = codes[at]
    total, weight = np.zeros(len(order)), np.ascontiguousarray(emit.T)
    a = np.broadcast_to(start[:, None], (len(start), len(order)))
    for lo, hi in slices:
        a = (move.T @ a[:, : hi - lo] if lo else a) * weight[:, codes[lo:hi]]
        s = a.sum(axis=0)
        a /= s
        total[: hi - lo] += np.log(s)
    out = np.empty(len(order))
    out[order] = total
    return out
