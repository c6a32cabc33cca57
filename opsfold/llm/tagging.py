"""A character-level bidirectional LSTM with CRF transitions, in numpy.

Small enough to be trained on the driver from a bounded set of labelled windows and to be
sent to every task.
"""

from __future__ import annotations

import numpy as np

#: Symbols: NUL to DEL by themselves, any other letter, any other character.
SYMBOLS = 130


def encode(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    return np.where(codes < 128, codes, np.where(codes < 0x2000, 128, 129)).astype(np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _fast_tanh(x: np.ndarray) -> np.ndarray:
    """A quotient of polynomials that stays within 0.024 of tanh."""
    x = np.clip(x, -3, 3)
    square = x * x
    x *= square + np.float32(27)
    square *= np.float32(9)
    square += np.float32(27)
    x /= square
    return x


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


class Tagger:
    """Scores tags for windows of symbols; ``weights`` holds all that is learned."""

    def __init__(self, tags: int, hidden: int = 12, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.hidden, self.tags = hidden, tags
        self.weights = {"out": rng.normal(0, 0.2, (2 * hidden, tags)), "bias": np.zeros(tags), "step": np.zeros((tags, tags))}
        for side in ("left", "right"):
            self.weights[f"{side}_in"] = rng.normal(0, 0.3, (SYMBOLS, 4 * hidden))
            self.weights[f"{side}_back"] = rng.normal(0, 0.3 / hidden**0.5, (hidden, 4 * hidden))

    def _run(self, side: str, symbols: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states by position, and what the gradient needs."""
        into, back, h = self.weights[f"{side}_in"], self.weights[f"{side}_back"], self.hidden
        state, cell, out, kept = np.zeros((len(symbols), h)), np.zeros((len(symbols), h)), [], []
        for t in range(symbols.shape[1]):
            gates = into[symbols[:, t]] + state @ back
            opened, fresh = _sigmoid(gates[:, : 3 * h]), np.tanh(gates[:, 3 * h :])
            before = cell
            cell = opened[:, h : 2 * h] * cell + opened[:, :h] * fresh
            kept.append((state, before, opened, fresh, np.tanh(cell)))
            state = opened[:, 2 * h :] * kept[-1][4]
            out.append(state)
        return np.stack(out, axis=1), kept

    def _gradient(self, side: str, symbols: np.ndarray, kept: list, outer: np.ndarray) -> dict[str, np.ndarray]:
        back, h = self.weights[f"{side}_back"], self.hidden
        into_sum, back_sum = np.zeros((SYMBOLS, 4 * h)), np.zeros_like(back)
        state, cell = np.zeros((len(symbols), h)), np.zeros((len(symbols), h))
        for t in range(symbols.shape[1] - 1, -1, -1):
            earlier, before, opened, fresh, shown = kept[t]
            enter, forget, leave = opened[:, :h], opened[:, h : 2 * h], opened[:, 2 * h :]
            state = state + outer[:, t]
            cell = cell + state * leave * (1 - shown**2)
            gates = np.concatenate(
                [cell * fresh * enter * (1 - enter), cell * before * forget * (1 - forget), state * shown * leave * (1 - leave), cell * enter * (1 - fresh**2)], axis=1
            )
            np.add.at(into_sum, symbols[:, t], gates)
            back_sum += earlier.T @ gates
            state, cell = gates @ back.T, cell * forget
        return {f"{side}_in": into_sum, f"{side}_back": back_sum}

    def scores(self, symbols: np.ndarray) -> np.ndarray:
        """Tag scores (windows, positions, tags)."""
        left, right = self._run("left", symbols)[0], self._run("right", symbols[:, ::-1])[0][:, ::-1]
        return np.concatenate([left, right], axis=2) @ self.weights["out"] + self.weights["bias"]

    def gradients(self, symbols: np.ndarray, tags: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean negative log likelihood of the tags under the CRF, and its gradient."""
        (left, left_kept), (right, right_kept) = self._run("left", symbols), self._run("right", symbols[:, ::-1])
        states = np.concatenate([left, right[:, ::-1]], axis=2)
        scores, step = states @ self.weights["out"] + self.weights["bias"], self.weights["step"]
        n, length, _ = scores.shape
        forward, backward = np.empty_like(scores), np.zeros_like(scores)
        forward[:, 0] = scores[:, 0]
        for t in range(1, length):
            forward[:, t] = _log_sum(forward[:, t - 1, :, None] + step, 1) + scores[:, t]
        for t in range(length - 2, -1, -1):
            backward[:, t] = _log_sum(step + (scores[:, t + 1] + backward[:, t + 1])[:, None], 2)
        total = _log_sum(forward[:, -1], 1)
        at = np.arange(n)[:, None], np.arange(length)[None], tags
        gold = scores[at].sum(axis=1) + step[tags[:, :-1], tags[:, 1:]].sum(axis=1)
        wrong = np.exp(forward + backward - total[:, None, None])
        wrong[at] -= 1
        wrong /= n
        pair = forward[:, :-1, :, None] + step + (scores + backward)[:, 1:, None] - total[:, None, None, None]
        moved = np.exp(pair).sum(axis=(0, 1))
        np.subtract.at(moved, (tags[:, :-1], tags[:, 1:]), 1)
        outer = wrong @ self.weights["out"].T
        h = self.hidden
        return float((total - gold).mean()), {
            "out": states.reshape(-1, 2 * h).T @ wrong.reshape(-1, self.tags), "bias": wrong.sum(axis=(0, 1)), "step": moved / n,
            **self._gradient("left", symbols, left_kept, outer[:, :, :h]),
            **self._gradient("right", symbols[:, ::-1], right_kept, outer[:, ::-1, h:]),
        }

    def train(self, symbols: np.ndarray, tags: np.ndarray, steps: int, batch: int = 32, rate: float = 0.02, seed: int = 4) -> float:
        """Adam on random batches; returns the loss of the last ones."""
        rng, loss = np.random.default_rng(seed), 0.0
        first, second = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for i in range(1, steps + 1):
            chosen = rng.integers(0, len(symbols), batch)
            now, slopes = self.gradients(symbols[chosen], tags[chosen])
            loss = now if i == 1 else 0.9 * loss + 0.1 * now
            for k, slope in slopes.items():
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.99 * second[k] + 0.01 * slope**2
                self.weights[k] -= rate * (1 - i / (steps + 1)) * first[k] / (1 - 0.9**i) / (np.sqrt(second[k] / (1 - 0.99**i)) + 1e-8)
        return loss

    def _read(self, symbols: np.ndarray) -> np.ndarray:
        """Tag scores (positions, tags, windows): those of :meth:`scores` in single precision, with a fast tanh."""
        h, out = self.hidden, np.empty((symbols.shape[1], self.tags, len(symbols)), dtype=np.float32)
        out[:] = self.weights["bias"][:, None]
        # A sigmoid is a tanh of half its input, so one call serves all gates.
        half = np.repeat([0.5, 1.0], [3 * h, h])
        for side, order in (("left", range(len(out))), ("right", range(len(out) - 1, -1, -1))):
            into, back = ((self.weights[f"{side}_{part}"] * half).astype(np.float32) for part in ("in", "back"))
            shown = (self.weights["out"][:h] if side == "left" else self.weights["out"][h:]).T.astype(np.float32)
            state, cell = np.zeros((len(symbols), h), np.float32), np.zeros((len(symbols), h), np.float32)
            for t in order:
                gates = np.take(into, symbols[:, t], axis=0)
                gates += state @ back
                gates = _fast_tanh(gates)
                opened = gates[:, : 3 * h] * np.float32(0.5) + np.float32(0.5)
                cell = opened[:, h : 2 * h] * cell + opened[:, :h] * gates[:, 3 * h :]
                state = opened[:, 2 * h :] * _fast_tanh(cell)
                out[t] += shown @ state.T
        return out

    def _best_paths(self, scores: np.ndarray) -> np.ndarray:
        """The most likely tags (windows, positions) under the CRF.

        Only windows in which some stretch of other tags can win over plain text are decoded in full.
        """
        step = self.weights["step"].astype(np.float32)
        tags = np.zeros((scores.shape[2], len(scores)), dtype=np.int8)
        # No stretch wins more than its best tags, its best inner steps and the steps at its ends allow.
        inner, ends = step[1:, 1:].max() - step[0, 0], max(step[0, 1:].max() - step[0, 0], 0) + max(step[1:, 0].max() - step[0, 0], 0)
        stretch, most = np.zeros(scores.shape[2], np.float32), np.full(scores.shape[2], -np.inf, np.float32)
        for won in scores[:, 1:].max(axis=1) - scores[:, 0] + inner:
            stretch = np.maximum(stretch, 0) + won
            most = np.maximum(most, stretch)
        unsure = np.flatnonzero(most + ends - inner > 0)
        best = scores[:, :, unsure]
        for t in range(1, len(best)):
            best[t] += (best[t - 1][:, None] + step[:, :, None]).max(axis=0)
        at = best[-1].argmax(axis=0)
        for t in range(len(best) - 1, -1, -1):
            tags[unsure, t] = at
            if t:
                at = (best[t - 1].T + step.T[at]).argmax(axis=1)
        return tags

    def spans(self, texts: list[str], window: int = 512, overlap: int = 48, batch: int = 1024) -> list[list[tuple[int, int, int]]]:
        """For each text, read whole, its tagged spans (start, kind, end).

        Tag 0 is plain text; kind k begins with tag 2k + 1 and goes on with 2k + 2.  Windows
        overlap.  What one finds only at its edge is left to its neighbour, and spans of one
        kind that overlap are parts of the same, so a span may be longer than a window.
        """
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        windows: list[tuple[int, int, int]] = []
        symbols: list[np.ndarray] = []

        def flush() -> None:
            if not windows:
                return
            tags = self._best_paths(self._read(np.stack(symbols)))
            for w in np.flatnonzero(tags.any(axis=1)).tolist():
                (text, start, size), own, at = windows[w], tags[w].tolist(), 0
                last = min(window, size - start)
                while at < last:
                    first, kind = at, (own[at] - 1) // 2
                    at += 1
                    if own[first]:
                        while at < last and own[at] == 2 * kind + 2:
                            at += 1
                        if (start == 0 or at > overlap // 4) and (start + window >= size or first < window - overlap // 4):
                            found[text].append((start + first, kind, start + at))
            windows.clear()
            symbols.clear()

        for i, text in enumerate(texts):
            codes = encode(text)
            for start in range(0, max(len(codes) - overlap, min(len(codes), 1)), window - overlap):
                part = codes[start : start + window]
                symbols.append(np.pad(part, (0, window - len(part)), constant_values=32))
                windows.append((i, start, len(codes)))
                if len(windows) == batch:
                    flush()
        flush()
        return [_joined(spans) for spans in found]


def _joined(spans: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Overlapping spans of one kind become one; the result is in order."""
    out: list[tuple[int, int, int]] = []
    for start, kind, end in sorted(spans, key=lambda s: (s[1], s[0], s[2])):
        if out and out[-1][1] == kind and start < out[-1][2]:
            start, end = out[-1][0], max(end, out.pop()[2])
        out.append((start, kind, end))
    return sorted(out)
