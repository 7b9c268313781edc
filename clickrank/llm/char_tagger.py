"""A character tagger: bidirectional LSTM with CRF transitions, in numpy.

Small enough to train on the Spark driver in seconds and to send to every
task. All arrays are time first: (steps, texts, units).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Weights = dict[str, np.ndarray]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


def _logsumexp(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _lstm(codes: np.ndarray, table: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, list]:
    """Hidden states of one direction, and what its gradient needs."""
    steps, texts = codes.shape
    units = inner.shape[0]
    h = c = np.zeros((texts, units), table.dtype)
    out, kept = np.empty((steps, texts, units), table.dtype), []
    for t in range(steps):
        z = table[codes[t]] + h @ inner
        gates = _sigmoid(z[:, : 3 * units])
        i, f, o = gates[:, :units], gates[:, units : 2 * units], gates[:, 2 * units :]
        g = np.tanh(z[:, 3 * units :])
        kept.append((h, c, i, f, o, g))
        c = f * c + i * g
        h = out[t] = o * np.tanh(c)
        kept[-1] += (c,)
    return out, kept


def _lstm_gradient(codes: np.ndarray, inner: np.ndarray, kept: list, d_out: np.ndarray, table_size: int) -> tuple:
    """Gradients of the input table and the inner weights, back through time."""
    d_inner = np.zeros_like(inner)
    d_table = np.zeros((table_size, inner.shape[1]), inner.dtype)
    dh = dc = np.zeros_like(d_out[0])
    for t in range(len(codes) - 1, -1, -1):
        h, before, i, f, o, g, c = kept[t]
        dh = dh + d_out[t]
        squashed = np.tanh(c)
        dc = dc + dh * o * (1 - squashed**2)
        dz = np.hstack(
            [dc * g * i * (1 - i), dc * before * f * (1 - f), dh * squashed * o * (1 - o), dc * i * (1 - g**2)]
        )
        d_inner += h.T @ dz
        np.add.at(d_table, codes[t], dz)
        dh, dc = dz @ inner.T, dc * f
    return d_table, d_inner


@dataclass
class CharTagger:
    """Weights by name; see `train`."""

    w: Weights

    def _emissions(self, codes: np.ndarray) -> tuple:
        ahead, kept_a = _lstm(codes, self.w["in_a"], self.w["re_a"])
        back, kept_b = _lstm(codes[::-1], self.w["in_b"], self.w["re_b"])
        states = np.concatenate([ahead, back[::-1]], axis=2)
        return states @ self.w["out"] + self.w["bias"], states, kept_a, kept_b

    def loss_and_gradient(self, codes: np.ndarray, tags: np.ndarray) -> tuple[float, Weights]:
        """Mean negative log-likelihood per text of the tag sequences, and its gradient."""
        scores, states, kept_a, kept_b = self._emissions(codes)
        steps, texts, _ = scores.shape
        move = self.w["move"]
        alpha, beta = np.empty_like(scores), np.zeros_like(scores)
        alpha[0] = scores[0]
        for t in range(1, steps):
            alpha[t] = scores[t] + _logsumexp(alpha[t - 1][:, :, None] + move, 1)
        for t in range(steps - 2, -1, -1):
            beta[t] = _logsumexp(move + (scores[t + 1] + beta[t + 1])[:, None, :], 2)
        total = _logsumexp(alpha[-1], 1)
        d_scores = np.exp(alpha + beta - total[:, None])
        at, who = np.ogrid[:steps, :texts]
        truth = scores[at, who, tags].sum(axis=0) + move[tags[:-1], tags[1:]].sum(axis=0)
        d_scores[at, who, tags] -= 1
        d_move = np.zeros_like(move)
        for t in range(1, steps):
            pair = alpha[t - 1][:, :, None] + move + (scores[t] + beta[t])[:, None, :] - total[:, None, None]
            d_move += np.exp(pair).sum(axis=0)
        np.subtract.at(d_move, (tags[:-1], tags[1:]), 1)
        d_states = d_scores @ self.w["out"].T
        units = self.w["re_a"].shape[0]
        size = len(self.w["in_a"])
        in_a, re_a = _lstm_gradient(codes, self.w["re_a"], kept_a, d_states[:, :, :units], size)
        in_b, re_b = _lstm_gradient(codes[::-1], self.w["re_b"], kept_b, d_states[::-1, :, units:], size)
        gradient = {
            "in_a": in_a,
            "re_a": re_a,
            "in_b": in_b,
            "re_b": re_b,
            "out": np.tensordot(states, d_scores, ([0, 1], [0, 1])),
            "bias": d_scores.sum(axis=(0, 1)),
            "move": d_move,
        }
        return float((total - truth).mean()), {k: v / texts for k, v in gradient.items()}

    def scores(self, codes: np.ndarray) -> np.ndarray:
        """The score of every tag at every character: (steps, tags, texts).

        The same as in training, but nothing is kept for a gradient. Both directions
        step together, and one product adds up what the character and the state say.
        """
        steps, texts = codes.shape
        size, units = len(self.w["in_a"]), self.w["re_a"].shape[0]
        both = np.stack([np.vstack([self.w[f"re_{d}"], self.w[f"in_{d}"]]).T for d in "ab"])
        both[:, : 3 * units] *= 0.5  # a gate is (tanh(z / 2) + 1) / 2
        out = np.ascontiguousarray(self.w["out"].reshape(2, units, -1).transpose(0, 2, 1))
        found = np.empty((steps, out.shape[1], texts), both.dtype)
        found[:] = self.w["bias"][:, None]
        seen = np.zeros((2, units + size, texts), both.dtype)  # the state, then which character it is
        h, z = seen[:, :units], np.empty((2, 4 * units, texts), both.dtype)
        i, f, o, g = (z[:, n * units : (n + 1) * units] for n in range(4))
        gates, c, each = z[:, : 3 * units], np.zeros_like(h), np.arange(size)[:, None].astype(codes.dtype)
        for t in range(steps):
            seen[0, units:] = codes[t] == each
            seen[1, units:] = codes[-1 - t] == each
            np.tanh(np.matmul(both, seen, out=z), out=z)
            gates *= 0.5
            gates += 0.5
            c *= f
            i *= g
            c += i
            np.tanh(c, out=h)
            h *= o
            found[t] += out[0] @ h[0]
            found[-1 - t] += out[1] @ h[1]
        return found

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each text (Viterbi), (steps, texts).

        Only texts in which some other tag may win are searched. All others keep tag 0.
        """
        scores = self.scores(codes)
        tags = np.zeros(codes.shape, np.int8)
        doubtful = np.flatnonzero(self._may_leave_first(scores))
        if len(doubtful):
            tags[:, doubtful] = self._search(scores[:, :, doubtful].transpose(0, 2, 1))
        return tags

    def _may_leave_first(self, scores: np.ndarray) -> np.ndarray:
        """False for each text whose best sequence is tag 0 throughout.

        The other tags are taken as one, with the best score and the best move any of
        them has. If no run of that one gains on tag 0, no run of real tags does.
        """
        gain = self.w["move"] - self.w["move"][0, 0]
        enter, stay, leave = gain[0, 1:].max(), gain[1:, 1:].max(), gain[1:, 0].max()
        lead = scores[:, 1:].max(axis=1) - scores[:, 0]
        run = lead[0]
        best = run + leave
        for ahead in lead[1:]:
            run = ahead + np.maximum(run + stay, enter)
            np.maximum(best, run + leave, out=best)
        return np.maximum(best, run) > 0

    def _search(self, scores: np.ndarray) -> np.ndarray:
        steps, texts, kinds = scores.shape
        best, came = scores[0], np.empty((steps, texts, kinds), np.int8)
        for t in range(1, steps):
            options = best[:, :, None] + self.w["move"]
            came[t] = options.argmax(axis=1)
            best = scores[t] + options.max(axis=1)
        tags = np.empty((steps, texts), np.int8)
        tags[-1] = best.argmax(axis=1)
        for t in range(steps - 1, 0, -1):
            tags[t - 1] = came[t][np.arange(texts), tags[t]]
        return tags


def train(
    codes: np.ndarray,
    tags: np.ndarray,
    n_codes: int,
    n_tags: int,
    units: int = 16,
    epochs: int = 12,
    batch: int = 64,
    rate: float = 0.02,
    seed: int = 7,
) -> CharTagger:
    """Fit on labelled texts of equal length, (steps, texts) each, with Adam."""
    rng = np.random.default_rng(seed)
    shape = {
        "in_a": (n_codes, 4 * units),
        "re_a": (units, 4 * units),
        "in_b": (n_codes, 4 * units),
        "re_b": (units, 4 * units),
        "out": (2 * units, n_tags),
        "bias": (n_tags,),
        "move": (n_tags, n_tags),
    }
    model = CharTagger({k: rng.normal(0, 0.2, s).astype(np.float32) for k, s in shape.items()})
    first = {k: np.zeros_like(v) for k, v in model.w.items()}
    second = {k: np.zeros_like(v) for k, v in model.w.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(codes.shape[1])
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            _, gradient = model.loss_and_gradient(codes[:, chosen], tags[:, chosen])
            size = np.sqrt(sum(float((g**2).sum()) for g in gradient.values()))
            step += 1
            for k, g in gradient.items():
                g = g * min(1.0, 5.0 / max(size, 1e-9))
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.99 * second[k] + 0.01 * g**2
                fixed = first[k] / (1 - 0.9**step), second[k] / (1 - 0.99**step)
                model.w[k] = (model.w[k] - rate * fixed[0] / (np.sqrt(fixed[1]) + 1e-8)).astype(np.float32)
    return model
