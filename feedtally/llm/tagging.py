"""Marks spans in text, character by character: a bidirectional LSTM with CRF transitions, in numpy.

The model is trained from texts with labelled spans and is small enough to go with each
task. It reads windows of a fixed size, so a text of any length is read in bounded memory.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

#: Characters of a window, and from one window's start to the next.
WINDOW, STEP = 96, 48
#: ASCII characters have a number each, others share one.
LETTERS = 129

Span = tuple[str, int, int]


def numbered(texts: Sequence[str]) -> np.ndarray:
    """Character numbers of windows, filled up with blanks."""
    points = np.frombuffer("".join(t[:WINDOW].ljust(WINDOW) for t in texts).encode("utf-32-le", "surrogatepass"), "<u4")
    return np.minimum(points, LETTERS - 1).astype(np.int64).reshape(-1, WINDOW)


@dataclass
class Tagger:
    """Weights of a trained model. Of each kind of span, one label begins it and one goes on."""

    kinds: list[str]
    letters: np.ndarray  # (2 directions, letters, 4 gates * cells): what each character adds to the gates
    cells: np.ndarray  # (2, cells, 4 * cells): what the last state adds
    labels: np.ndarray  # (2 * cells, labels)
    bias: np.ndarray
    follows: np.ndarray  # (labels, labels): score of one label after another

    def states(self, texts: np.ndarray) -> tuple[np.ndarray, list]:
        """States of both directions for each character, and what training needs to go back."""
        both = np.stack([texts, texts[:, ::-1]])
        size = self.cells.shape[1]
        h = c = np.zeros((2, len(texts), size), np.float32)
        out, kept = np.empty((2, *texts.shape, size), np.float32), []
        for t in range(texts.shape[1]):
            gates = np.matmul(h, self.cells)
            for way in (0, 1):
                gates[way] += self.letters[way][both[way, :, t]]
            i, f, o = (1 / (1 + np.exp(-gates[..., k * size:(k + 1) * size])) for k in range(3))
            g = np.tanh(gates[..., 3 * size:])
            before = h, c
            c = f * c + i * g
            squashed = np.tanh(c)
            h = o * squashed
            out[:, :, t] = h
            kept.append((i, f, o, g, squashed, *before))
        return np.concatenate([out[0], out[1][:, ::-1]], axis=2), kept

    def find(self, texts: Sequence[str]) -> list[list[Span]]:
        """Spans of the likeliest labels of each window."""
        scores = self.states(numbered(texts))[0] @ self.labels + self.bias
        best, back = scores[:, 0] + self.starts(), []
        for t in range(1, WINDOW):
            paths = best[:, :, None] + self.follows
            back.append(paths.argmax(1))
            best = paths.max(1) + scores[:, t]
        label = best.argmax(1)
        found = [label]
        for step in reversed(back):
            label = step[np.arange(len(label)), label]
            found.append(label)
        return [self.spans(labels) for labels in np.stack(found[::-1], 1)]

    def starts(self) -> np.ndarray:
        return self.follows[0]  # as after a character outside any span

    def spans(self, labels: np.ndarray) -> list[Span]:
        out: list[Span] = []
        if not labels.any():
            return out
        for at, label in enumerate([*labels.tolist(), 0]):
            if label % 2 == 1:
                out.append((self.kinds[label // 2], at, at + 1))
            elif label and out and out[-1][2] == at and out[-1][0] == self.kinds[label // 2 - 1]:
                out[-1] = (*out[-1][:2], at + 1)
        return out


def labelled(spans: Sequence[Span], kinds: list[str]) -> np.ndarray:
    """Labels of a window: 0 outside, 2k + 1 where a span of kind k begins, 2k + 2 where it goes on."""
    labels = np.zeros(WINDOW, np.int64)
    for kind, start, end in spans:
        labels[start:end] = 2 * kinds.index(kind) + 2
        labels[start:start + 1] = 2 * kinds.index(kind) + 1
    return labels


def _sum_exp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def _crf_slopes(model: Tagger, scores: np.ndarray, gold: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the negative log-likelihood: for the scores and for the transitions."""
    rows, steps, size = scores.shape
    ahead, behind = np.empty_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0] + model.starts()
    for t in range(1, steps):
        ahead[:, t] = _sum_exp(ahead[:, t - 1, :, None] + model.follows, 1) + scores[:, t]
    for t in range(steps - 2, -1, -1):
        behind[:, t] = _sum_exp(model.follows + (scores[:, t + 1] + behind[:, t + 1])[:, None], 2)
    total = _sum_exp(ahead[:, -1], 1)
    chance = np.exp(ahead + behind - total[:, None, None])
    pairs = np.exp(ahead[:, :-1, :, None] + model.follows + (scores[:, 1:] + behind[:, 1:])[:, :, None] - total[:, None, None, None]).sum((0, 1))
    np.subtract.at(pairs, (gold[:, :-1], gold[:, 1:]), 1)
    pairs[0] += chance[:, 0].sum(0)
    np.subtract.at(pairs[0], gold[:, 0], 1)
    chance[np.arange(rows)[:, None], np.arange(steps), gold] -= 1
    return chance / rows, pairs / rows


def train(examples: Sequence[tuple[str, Sequence[Span]]], kinds: list[str], cells: int = 24, steps: int = 300,
          rows: int = 64, rate: float = 0.01, seed: int = 7) -> Tagger:
    """A model of ``examples``: texts of a window's size at most, each with its spans."""
    rng = np.random.default_rng(seed)
    size = 2 * len(kinds) + 1
    weight = lambda *shape: rng.normal(0, 0.2, shape).astype(np.float32)
    model = Tagger(kinds, weight(2, LETTERS, 4 * cells), weight(2, cells, 4 * cells), weight(2 * cells, size),
                   np.zeros(size, np.float32), np.zeros((size, size), np.float32))
    texts, gold = numbered([t for t, _ in examples]), np.stack([labelled(s, kinds) for _, s in examples])
    names = ("letters", "cells", "labels", "bias", "follows")
    means = {n: (np.zeros_like(getattr(model, n)), np.zeros_like(getattr(model, n))) for n in names}
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(texts), rows)
        states, kept = model.states(texts[batch])
        scores, follows = _crf_slopes(model, states @ model.labels + model.bias, gold[batch])
        slopes = {"bias": scores.sum((0, 1)), "follows": follows, "labels": np.einsum("rth,rtl->hl", states, scores)}
        inner = scores @ model.labels.T
        slopes["letters"], slopes["cells"] = _lstm_slopes(model, texts[batch], np.stack([inner[..., :cells], inner[:, ::-1, cells:]]), kept)
        pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
        for name in names:  # Adam
            slope, (first, second) = np.clip(slopes[name], -1, 1), means[name]
            first += 0.1 * (slope - first)
            second += 0.01 * (slope ** 2 - second)
            getattr(model, name)[...] -= pace * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return model


def _lstm_slopes(model: Tagger, texts: np.ndarray, outer: np.ndarray, kept: list) -> tuple[np.ndarray, np.ndarray]:
    """Slopes for the letters and the cells, given those for the states of each direction."""
    letters, cells = np.zeros_like(model.letters), np.zeros_like(model.cells)
    both = np.stack([texts, texts[:, ::-1]])
    dh = dc = 0
    gates = np.empty((*both.shape, model.letters.shape[2]), np.float32)
    for t in range(texts.shape[1] - 1, -1, -1):
        i, f, o, g, squashed, h, c = kept[t]
        dh = dh + outer[:, :, t]
        dc = dc + dh * o * (1 - squashed ** 2)
        gates[:, :, t] = np.concatenate([dc * g * i * (1 - i), dc * c * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g ** 2)], axis=2)
        cells += np.matmul(h.transpose(0, 2, 1), gates[:, :, t])
        dh, dc = np.matmul(gates[:, :, t], model.cells.transpose(0, 2, 1)), dc * f
    for way in (0, 1):
        picked = np.zeros((both[way].size, LETTERS), np.float32)
        picked[np.arange(len(picked)), both[way].ravel()] = 1
        letters[way] = picked.T @ gates[way].reshape(len(picked), -1)
    return letters, cells
