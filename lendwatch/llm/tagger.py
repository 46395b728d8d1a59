"""A character-level bidirectional LSTM with a CRF on top, in NumPy: training and batched decoding."""

from __future__ import annotations

import numpy as np

# Letters without case, one symbol for all digits, common punctuation; 0 pads, 1 is any other character.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0@.+-_()[] ,:;/\n%&'\"|"
SYMBOLS = len(ALPHABET) + 2


def _code_table() -> np.ndarray:
    table = np.ones(65536, np.uint8)
    for i, char in enumerate(ALPHABET):
        table[ord(char)] = table[ord(char.upper())] = i + 2
    table[ord("1") : ord("9") + 1] = table[ord("0")]
    return table


CODES = _code_table()


def encode(text: str) -> np.ndarray:
    """One symbol per code point."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    return CODES[np.minimum(points, 65535)]


def _lstm(x: np.ndarray, w: dict[str, np.ndarray], keep: bool) -> tuple[np.ndarray, list]:
    """Hidden states (time, hidden, batch) for symbols ``x`` (time, batch).

    Three sigmoid gates and the candidate go through one tanh; the batch is the last axis, so that each
    gate is one block of memory.
    """
    size = w["u"].shape[1]
    scale = np.ones((4 * size, 1), np.float32)
    scale[: 3 * size] = 0.5
    table, u = (w["x"] + w["b"][:, None]) * scale, w["u"] * scale
    h = np.zeros((size, x.shape[1]), table.dtype)
    c = np.zeros_like(h)
    out = np.empty((len(x), *h.shape), table.dtype)
    steps = []
    x = x.astype(np.intp)
    g = np.empty((4 * size, x.shape[1]), table.dtype)
    for t in range(len(x)):
        if keep:
            g = np.empty_like(g)
        np.take(table, x[t], axis=1, out=g, mode="clip")  # clipping skips a bounds check; no symbol is out of bounds
        g += u @ h
        np.tanh(g, out=g)
        gates = g[: 3 * size]
        gates += 1
        gates *= 0.5
        i, f, o, a = g[:size], g[size : 2 * size], g[2 * size : 3 * size], g[3 * size :]
        before = c
        c = f * c
        c += i * a
        tc = np.tanh(c)
        if keep:
            steps.append((h, before, g, tc))
        h = np.multiply(o, tc, out=out[t])
    return out, steps


def _lstm_back(x: np.ndarray, w: dict[str, np.ndarray], steps: list, dout: np.ndarray) -> dict[str, np.ndarray]:
    size = w["u"].shape[1]
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    dh = dc = np.zeros_like(dout[0])
    for t in range(len(x) - 1, -1, -1):
        h, before, g, tc = steps[t]
        i, f, o, a = g[:size], g[size : 2 * size], g[2 * size : 3 * size], g[3 * size :]
        dh = dh + dout[t]
        dc = dc + dh * o * (1 - tc * tc)
        dz = np.concatenate([dc * a * i * (1 - i), dc * before * f * (1 - f), dh * tc * o * (1 - o), dc * i * (1 - a * a)])
        np.add.at(grad["x"].T, x[t], dz.T)
        grad["b"] += dz.sum(1)
        grad["u"] += dz @ h.T
        dh, dc = w["u"].T @ dz, dc * f
    return grad


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + np.squeeze(top, axis)


class Tagger:
    """Tags 0 (outside) to ``tags - 1`` for every character."""

    def __init__(self, tags: int, hidden: int = 8, seed: int = 7):
        rng = np.random.default_rng(seed)
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        lstm = lambda: {"x": draw(4 * hidden, SYMBOLS), "u": draw(4 * hidden, hidden), "b": np.zeros(4 * hidden, np.float32)}
        self.fore, self.back = lstm(), lstm()
        self.top = {"w": draw(tags, 2 * hidden), "b": np.zeros(tags, np.float32), "t": np.zeros((tags, tags), np.float32)}

    def emissions(self, x: np.ndarray, keep: bool = False) -> tuple[np.ndarray, tuple]:
        """Scores (time, tag, batch) and what the gradients need."""
        fore, a = _lstm(x, self.fore, keep)
        back, b = _lstm(x[::-1], self.back, keep)
        half = fore.shape[1]
        scores = self.top["w"][:, :half] @ fore
        scores += self.top["w"][:, half:] @ back[::-1]
        scores += self.top["b"][:, None]
        return scores, (fore, back, a, b)

    def loss(self, x: np.ndarray, y: np.ndarray) -> tuple[float, list[dict[str, np.ndarray]]]:
        """Mean negative log-likelihood of the tag paths ``y`` and its gradients. x, y: (time, batch)."""
        scores, (fore, back, a, b) = self.emissions(x, keep=True)
        scores = scores.transpose(0, 2, 1)
        steps, batch, tags = scores.shape
        t = self.top["t"]
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for k in range(1, steps):
            alpha[k] = _logsum(alpha[k - 1][:, :, None] + t, 1) + scores[k]
        for k in range(steps - 2, -1, -1):
            beta[k] = _logsum(t + (scores[k + 1] + beta[k + 1])[:, None, :], 2)
        total = _logsum(alpha[-1], 1)
        gold = np.take_along_axis(scores, y[:, :, None], 2)[:, :, 0].sum(0) + t[y[:-1], y[1:]].sum(0)
        ds = np.exp(alpha + beta - total[None, :, None])
        ds[np.arange(steps)[:, None], np.arange(batch), y] -= 1
        dt = np.zeros_like(t)
        for k in range(1, steps):
            dt += np.exp(alpha[k - 1][:, :, None] + t + (scores[k] + beta[k])[:, None, :] - total[:, None, None]).sum(0)
        np.add.at(dt, (y[:-1].ravel(), y[1:].ravel()), -1)
        ds /= batch
        half = fore.shape[1]
        both = np.concatenate([fore, back[::-1]], 1)
        dtop = {"w": np.einsum("tbk,thb->kh", ds, both), "b": ds.sum((0, 1)), "t": dt / batch}
        dboth = self.top["w"].T @ ds.transpose(0, 2, 1)
        return float((total - gold).mean()), [_lstm_back(x, self.fore, a, dboth[:, :half]), _lstm_back(x[::-1], self.back, b, dboth[::-1, half:]), dtop]

    def fit(self, x: np.ndarray, y: np.ndarray, steps: int = 200, batch: int = 64, rate: float = 0.02, seed: int = 11) -> float:
        """Adam over random batches of windows. x, y: (windows, time). Returns the last loss."""
        rng = np.random.default_rng(seed)
        groups = [self.fore, self.back, self.top]
        first = [{k: np.zeros_like(v) for k, v in g.items()} for g in groups]
        second = [{k: np.zeros_like(v) for k, v in g.items()} for g in groups]
        loss = 0.0
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(x), batch)
            loss, grads = self.loss(x[pick].T, y[pick].T)
            pace = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for group, grad, m, v in zip(groups, grads, first, second):
                for k in group:
                    d = np.clip(grad[k], -1, 1)
                    m[k] = 0.9 * m[k] + 0.1 * d
                    v[k] = 0.99 * v[k] + 0.01 * d * d
                    group[k] -= (pace * (m[k] / (1 - 0.9**step)) / (np.sqrt(v[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
        return loss

    def decode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best paths of windows (time, batch) that leave tag 0: their numbers, tags and emission scores.

        A first pass takes all other tags for one, with their best scores and transitions. Where even that
        one never beats tag 0, tag 0 throughout is the best path, and the full search is skipped.
        """
        scores, _ = self.emissions(x)
        t = self.top["t"]
        enter, stay, leave = (float(part.max() - t[0, 0]) for part in (t[0, 1:], t[1:, 1:], t[1:, 0]))
        better = scores[:, 1].copy()
        for tag in range(2, scores.shape[1]):
            np.maximum(better, scores[:, tag], out=better)
        better -= scores[:, 0]
        for k in range(1, len(better)):  # the first step may start in any tag for nothing
            better[k] += np.maximum(better[k - 1] + stay, enter)
        busy = np.flatnonzero((better.max(0) + leave > 0) | (better[-1] > 0))
        scores = scores[:, :, busy].transpose(0, 2, 1)
        best = scores[0]
        back = np.zeros(scores.shape, np.int8)
        for k in range(1, len(scores)):
            ways = best[:, :, None] + t
            back[k] = ways.argmax(1)
            best = ways.max(1) + scores[k]
        tags = np.empty(scores.shape[:2], np.int8)
        tags[-1] = best.argmax(1)
        for k in range(len(scores) - 1, 0, -1):
            tags[k - 1] = np.take_along_axis(back[k], tags[k][:, None].astype(np.int64), 1)[:, 0]
        return busy, tags, scores
