"""A gated recurrent unit over word classes, in numpy: training step and scoring."""

from __future__ import annotations

import heapq

import numpy as np

HIDDEN = 24


def initial_weights(class_shares: np.ndarray) -> dict[str, np.ndarray]:
    """Small random weights; the output starts at the classes' shares of all tokens."""
    classes, draw = len(class_shares), np.random.RandomState(7)
    scale = lambda *shape: (draw.randn(*shape) / np.sqrt(HIDDEN)).astype(np.float32)
    return {
        "inputs": scale(classes + 1, 3 * HIDDEN),  # one row a class, the last for the start of a text
        "state": scale(HIDDEN, 3 * HIDDEN),
        "output": 0.1 * scale(HIDDEN, classes),
        "bias": np.log(class_shares).astype(np.float32),
    }


def pack(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def unpack(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    cuts = np.cumsum([w.size for w in like.values()])[:-1]
    return {k: part.reshape(w.shape).astype(np.float32) for (k, w), part in zip(like.items(), np.split(flat, cuts))}


def _turned(w: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Weights with features in rows: a step's arrays have a column a lane, and their parts are contiguous.

    The sign of both gates is turned too, as their exponentials need it.
    """
    turned = {k: np.ascontiguousarray(v.T) for k, v in w.items()}
    for k in ("inputs", "state"):
        turned[k][: 2 * HIDDEN] *= -1
    return turned


def _step(state: np.ndarray, a_gates, a_new, h, g, gates, c, apart, new) -> None:
    """One token further from state ``h`` and the token's input weights; fills the arrays that follow.

    g: state weights by h; gates: update z, then reset r; c: the candidate;
    apart: h less c; new: the next state.
    """
    np.matmul(state, h, out=g)
    np.add(a_gates, g[: 2 * HIDDEN], out=gates)
    np.exp(gates, out=gates)
    np.add(gates, 1, out=gates)
    np.reciprocal(gates, out=gates)
    np.multiply(gates[HIDDEN:], g[2 * HIDDEN :], out=c)
    np.add(c, a_new, out=c)
    np.tanh(c, out=c)
    np.subtract(h, c, out=apart)
    np.multiply(apart, gates[:HIDDEN], out=new)
    np.add(new, c, out=new)


def _softmax(turned: dict[str, np.ndarray], states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per state (column): logits less their maximum, their exponentials and the sum of these."""
    logits = turned["output"] @ states
    logits += turned["bias"][:, None]
    logits -= logits.max(axis=0)
    shares = np.exp(logits)
    return logits, shares, shares.sum(axis=0)


def _strung(first: np.ndarray, lanes: int, mixed: bool = False) -> np.ndarray:
    """Places of all tokens by (step, lane), -1 past a lane's end; text i is at first[i] to first[i + 1].

    Whole texts follow each other on a lane: the longest first, or ``mixed``.
    Lanes are about equally long, and ordered from long to short.
    """
    lengths = np.diff(first)
    free = [(0, lane) for lane in range(min(lanes, len(lengths)))]
    strung: list[list[int]] = [[] for _ in free]
    for text in np.argsort(-lengths, kind="stable"):
        used, lane = heapq.heappop(free)
        strung[lane].append(int(text))
        heapq.heappush(free, (used + int(lengths[text]), lane))
    if mixed:
        draw = np.random.RandomState(11)
        strung = [[texts[k] for k in draw.permutation(len(texts))] for texts in strung]
    strung.sort(key=lambda texts: -sum(int(lengths[t]) for t in texts))
    totals = [sum(int(lengths[t]) for t in texts) for texts in strung]
    place = np.full((max(totals, default=0), len(strung)), -1, np.int32)
    for lane, texts in enumerate(strung):
        if totals[lane]:
            place[: totals[lane], lane] = np.concatenate([np.arange(first[t], first[t + 1]) for t in texts])
    return place


def _inputs(classes: np.ndarray, first: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """What is read before each token, ``start`` at the start of a text; and whether a text starts there."""
    begins = np.zeros(len(classes) + 1, bool)
    begins[first[:-1]] = True
    inputs = np.roll(classes, 1)
    inputs[begins[:-1]] = start
    return inputs, begins


def train(w: dict[str, np.ndarray], classes: np.ndarray, first: np.ndarray, window: int = 32, batch: int = 64, rate: float = 0.01) -> dict[str, np.ndarray]:
    """One pass of truncated backpropagation over every token; text i is classes[first[i]:first[i + 1]].

    Gradients stop at the borders of ``window`` tokens, while the state is
    carried over them to the end of the text.  Adam scales the steps.
    """
    w = {k: v.copy() for k, v in w.items()}
    mean, square, steps = {k: np.zeros_like(v) for k, v in w.items()}, {k: np.zeros_like(v) for k, v in w.items()}, 0
    place = _strung(first, batch, mixed=True)
    inputs, begins = _inputs(classes, first, len(w["bias"]))
    share = np.float32(1 / (window * max(1, place.shape[1])))
    h = np.zeros((HIDDEN, place.shape[1]), np.float32)
    flat = lambda x: x.transpose(1, 0, 2).reshape(x.shape[1], -1)  # (step, feature, lane) to (feature, step and lane)
    for t0 in range(0, len(place), window):
        at = place[t0 : t0 + window]
        at = at[:, at[0] >= 0]
        x, y, inside = inputs[at], classes[at].ravel(), (at >= 0).ravel()
        goes_on = (~begins[at]).astype(np.float32)
        resets = begins[at].any(axis=1)
        turned = _turned(w)
        read = np.ascontiguousarray(turned["inputs"][:, x].transpose(1, 0, 2))
        h = np.ascontiguousarray(h[:, : at.shape[1]])
        g, gates, c, apart, states, before = (np.empty((len(at), n * HIDDEN, at.shape[1]), np.float32) for n in (3, 2, 1, 1, 1, 1))
        for t, step in enumerate(zip(read[:, : 2 * HIDDEN], read[:, 2 * HIDDEN :], before, g, gates, c, apart, states)):
            np.multiply(h, goes_on[t] if resets[t] else 1, out=before[t])
            _step(turned["state"], *step)
            h = states[t]
        states = flat(states)
        _, error, total = _softmax(turned, states)
        error /= total
        error[y, np.arange(len(y))] -= 1
        error *= inside * share
        dh = np.ascontiguousarray((w["output"] @ error).reshape(HIDDEN, *at.shape).transpose(1, 0, 2))
        z, r = gates[:, :HIDDEN], gates[:, HIDDEN:]
        to_c = (1 - z) * (1 - c * c)
        to_g = np.empty((len(at), 3, *h.shape), np.float32)  # from the new state's gradient to that of each part of g
        np.multiply(apart, z * (1 - z), out=to_g[:, 0])
        np.multiply(to_c, r, out=to_g[:, 2])
        np.multiply(to_g[:, 2], g[:, 2 * HIDDEN :] * (1 - r), out=to_g[:, 1])
        dg, carried, kept = g, np.zeros_like(h), np.empty_like(h)
        for t in range(len(at) - 1, -1, -1):
            dh[t] += carried
            np.multiply(to_g[t], dh[t], out=dg[t].reshape(to_g[t].shape))
            np.matmul(w["state"], dg[t], out=carried)
            carried += np.multiply(dh[t], z[t], out=kept)
            if resets[t]:
                carried *= goes_on[t]
        chosen = np.zeros((len(w["inputs"]), len(y)), np.float32)
        chosen[x.ravel(), np.arange(len(y))] = 1
        dg, dc = flat(dg), flat(np.multiply(dh, to_c, out=dh))
        grads = {
            "inputs": chosen @ np.concatenate((dg[: 2 * HIDDEN], dc)).T,
            "state": flat(before) @ dg.T,
            "output": states @ error.T,
            "bias": error.sum(axis=1),
        }
        steps += 1
        for k, grad in grads.items():
            mean[k] += 0.1 * (grad - mean[k])
            square[k] += 0.01 * (grad * grad - square[k])
            w[k] -= rate * (mean[k] / (1 - 0.9**steps)) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-6)
    return w


def log_likelihoods(w: dict[str, np.ndarray], classes: np.ndarray, first: np.ndarray, lanes: int = 512, window: int = 32) -> np.ndarray:
    """Natural log-probability of the class sequence of each text; text i is classes[first[i]:first[i + 1]].

    A text's state starts at zero and is carried over all windows to its end.
    """
    place = _strung(first, lanes)
    inputs, begins = _inputs(classes, first, len(w["bias"]))
    sums, turned = np.zeros(len(classes) + 1), _turned(w)
    h = np.zeros((HIDDEN, place.shape[1]), np.float32)
    for t0 in range(0, len(place), window):
        states, tokens = [], []
        for at in place[t0 : t0 + window]:
            at = at[at >= 0]
            starts = begins[at]
            h = h[:, : len(at)] * ~starts if starts.any() else np.ascontiguousarray(h[:, : len(at)])
            read, own = turned["inputs"][:, inputs[at]], [np.empty((n * HIDDEN, len(at)), np.float32) for n in (3, 2, 1, 1, 1)]
            _step(turned["state"], read[: 2 * HIDDEN], read[2 * HIDDEN :], h, *own)
            h = own[-1]
            states.append(h)
            tokens.append(at)
        tokens = np.concatenate(tokens)
        logits, _, total = _softmax(turned, np.concatenate(states, axis=1))
        sums[tokens + 1] = logits[classes[tokens], np.arange(len(tokens))] - np.log(total)
    np.cumsum(sums, out=sums)
    return sums[first[1:]] - sums[first[:-1]]
