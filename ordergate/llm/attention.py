"""A small causal self-attention language model in numpy.

One attention head reads the ids before a position; what it returns and the
last id's own embedding choose a mixture over a few distributions of the next
id: ``EXPERTS`` learned ones, and one counted table of what follows the last id.
A mixture is normalised by its few weights, so scoring a token never has to touch
the whole vocabulary.

Texts are read in overlapping windows: each window holds ``SPAN`` ids of
context and then ``SPAN`` ids that it scores, so every token is scored once and
with at least ``SPAN`` ids of context, or all there are.
"""

from __future__ import annotations

import numpy as np

SPAN = 16
WIDTH = 16
HIDDEN = WIDTH
EXPERTS = 15
#: Share of a token that each expert gives every id beyond what it has seen.
SMOOTHING = np.float32(1e-8)


def windows(ids: np.ndarray, lengths: np.ndarray, start: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows over ragged texts: inputs (n, 2*SPAN) and targets (n, SPAN), -1 where there is none.

    ``start`` stands before every text; positions before it hold -1 too.
    """
    counts = -(-lengths // SPAN)
    ends = np.cumsum(counts)
    n = int(ends[-1]) if len(ends) else 0
    text = np.repeat(np.arange(len(lengths)), counts)
    first = (np.arange(n) - np.repeat(ends - counts, counts)) * SPAN  # in its text
    offset = (np.cumsum(lengths) - lengths)[text]
    padded = np.concatenate([ids, [-1]]).astype(np.int32)
    place = first[:, None] + np.arange(SPAN)
    inside = place < lengths[text][:, None]
    targets = padded[np.where(inside, offset[:, None] + place, -1)]
    place = first[:, None] + np.arange(-SPAN - 1, SPAN - 1)  # the id before each target, and SPAN more
    inside = (place >= 0) & (place < lengths[text][:, None])
    inputs = padded[np.where(inside, offset[:, None] + place, -1)]
    inputs[place == -1] = start
    return inputs, targets


def _add(out: np.ndarray, ids: np.ndarray, rows: np.ndarray) -> None:
    """Add to each row of ``out`` the ``rows`` of its id; -1 is the last row."""
    width = out.shape[1]
    # Several times as fast as by whole rows.
    np.add.at(out.reshape(-1), (ids.astype(np.int64)[:, None] * width + np.arange(width)).reshape(-1), rows.reshape(-1))


class Followers:
    """Distribution of the next id given the last, from counts of pairs.

    ``classes`` gives each id's class, ``counts`` how often a class follows
    another, and ``shares`` each id's share of its class.  Part of what was counted
    is held back for pairs that were not seen.
    """

    HELD_BACK = 0.75

    def __init__(self, classes: np.ndarray, counts: np.ndarray, shares: np.ndarray):
        self.classes, self.shares = classes.astype(np.int32), shares.astype(np.float32)
        overall = counts.sum(0) + 0.1
        overall /= overall.sum()
        held = np.minimum(counts, self.HELD_BACK).sum(1, keepdims=True) + 0.1
        table = np.maximum(counts - self.HELD_BACK, 0) + held * overall
        self.table = (table / table.sum(1, keepdims=True)).astype(np.float32)

    def chance(self, last: np.ndarray, next_: np.ndarray) -> np.ndarray:
        return self.table[self.classes.take(last), self.classes.take(next_)] * self.shares.take(next_)

    def chance_of_any(self, among: np.ndarray) -> np.ndarray:
        """By class of the last id, the chance that the next one is in the mask ``among``."""
        return self.table @ np.bincount(self.classes[among], self.shares[among], len(self.table)).astype(np.float32)


_LATER = np.triu(np.ones((SPAN, 2 * SPAN), bool), SPAN + 1)  # keys after the query's own place
_SO_FAR = (~_LATER).astype(np.float32)
_SCALE = np.float32(WIDTH ** -0.5)


class Attention:
    """Parameters by name; ``emit`` holds each expert's distribution over the vocabulary."""

    def __init__(self, size: int, followers: Followers | None = None, seed: int = 0):
        """``size``: ids of the vocabulary, the start id included."""
        draw = np.random.default_rng(seed)
        normal = lambda *shape: (draw.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
        self.size = size
        self.followers = followers or Followers(np.zeros(size), np.ones((1, 1)), np.full(size, 1 / size))
        self.p = {
            "embed": normal(size, WIDTH) * np.float32(np.sqrt(size) * 0.5), "place": normal(2 * SPAN, WIDTH),
            "query": normal(WIDTH, WIDTH), "key": normal(WIDTH, WIDTH), "value": normal(WIDTH, WIDTH),
            "last": normal(WIDTH, HIDDEN), "mixed": normal(WIDTH, HIDDEN), "bias": np.zeros(HIDDEN, np.float32),
            "choose": normal(HIDDEN, EXPERTS + 1), "prior": np.zeros(EXPERTS + 1, np.float32),
        }
        self.emit = draw.dirichlet(np.ones(size), EXPERTS).T.astype(np.float32)
        self.freeze()

    def freeze(self) -> None:
        """Multiply out what depends on an id alone."""
        p = self.p
        # One more row for "no id": no expert emits it and attention is masked there.
        embed = np.vstack([p["embed"], np.zeros((1, WIDTH), np.float32)])
        self._query, self._query_at = embed @ p["query"] * _SCALE, p["place"][SPAN:] @ p["query"] * _SCALE
        self._key, self._key_at = embed @ p["key"], p["place"] @ p["key"]
        # A column of ones beside the values adds up the weights; "no id" has zeros, whatever its place.
        value = lambda rows, ones: np.hstack([rows @ p["value"] @ p["mixed"], np.full((len(rows), 1), ones, np.float32)])
        self._value, self._value_at = value(embed, 1), value(p["place"], 0)
        self._last, self._last_at = embed @ p["last"] + p["bias"], p["place"][SPAN:] @ p["last"]

    def _attend(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        """For the ids ``x``: queries, keys, values, weights, their sums, the hidden layer and each distribution's weight in the mixture."""
        own = x[:, SPAN:]
        query, key = self._query.take(own, 0), self._key.take(x, 0)  # several times as fast as an index
        query += self._query_at
        key += self._key_at
        weight = np.matmul(query, key.transpose(0, 2, 1))
        np.exp(np.minimum(weight, 60, out=weight), out=weight)
        weight *= _SO_FAR
        value = self._value.take(x, 0)
        value += self._value_at
        if (x < 0).any():
            value[x < 0] = 0
        hidden = np.matmul(weight, value)
        total = hidden[:, :, -1:] + np.float32(1e-20)
        hidden = hidden[:, :, :-1] / total
        hidden += self._last.take(own, 0)
        hidden += self._last_at
        np.maximum(hidden, 0, out=hidden)
        choice = hidden.reshape(-1, HIDDEN) @ self.p["choose"]
        choice += self.p["prior"]
        np.exp(np.minimum(choice, 60, out=choice), out=choice)
        return query, key, value, weight, total, hidden, choice

    def log10(self, inputs: np.ndarray, targets: np.ndarray, among: np.ndarray, batch: int = 512) -> tuple[np.ndarray, np.ndarray]:
        """log10 probabilities, given the ids before each target, of the target and of any id in the mask ``among``; 0 where there is none."""
        out, any_ = np.zeros(targets.shape, np.float32), np.zeros(targets.shape, np.float32)
        emit, follows = self.emit[among].sum(0), self.followers.chance_of_any(among)
        for i in range(0, len(inputs), batch):
            x, y = inputs[i:i + batch], targets[i:i + batch]
            choice = self._attend(x)[-1]
            total = choice.sum(1)
            learned, counted, last = choice[:, :EXPERTS], choice[:, EXPERTS], x[:, SPAN:].ravel()
            chance = np.einsum("ij,ij->i", learned, self.emit.take(y.ravel(), 0)) + counted * self.followers.chance(last, y.ravel())
            for scores, chance in ((out, chance), (any_, learned @ emit + counted * follows[self.followers.classes[last]])):
                scores[i:i + batch] = np.where(y >= 0, np.log10(chance / total + np.float32(1e-30)).reshape(y.shape), 0)
        return out, any_

    def gradients(self, inputs: np.ndarray, targets: np.ndarray, batch: int = 256) -> dict[str, np.ndarray]:
        """Summed over all targets: the gradient of each parameter, how often each expert is expected to have given each id, and ``n``, the targets.

        The sums of two sets of windows add up to those of both.
        """
        p = self.p
        # From what reaches a key, value, query and the last id back to the embedding.
        back = np.vstack([p["key"].T, (p["value"] @ p["mixed"]).T, p["query"].T * _SCALE, p["last"].T])
        embed = np.vstack([p["embed"], np.zeros((1, WIDTH), np.float32)])
        by_id = np.zeros_like(embed)  # the last row: no id
        by_place, by_matrix = np.zeros((2 * SPAN, 4 * WIDTH), np.float32), np.zeros((WIDTH, 4 * WIDTH), np.float32)
        g = {"experts": np.zeros((self.size + 1, EXPERTS), np.float32), "choose": np.zeros_like(p["choose"]), "prior": np.zeros_like(p["prior"]),
             "n": np.array(float((targets >= 0).sum()))}
        for i in range(0, len(inputs), batch):
            x, y = inputs[i:i + batch], targets[i:i + batch].ravel()
            query, key, value, weight, total, hidden, choice = self._attend(x)
            choice /= choice.sum(1, keepdims=True)
            share = np.empty_like(choice)
            np.multiply(choice[:, :EXPERTS], self.emit.take(y, 0), out=share[:, :EXPERTS])
            share[:, EXPERTS] = choice[:, EXPERTS] * self.followers.chance(x[:, SPAN:].ravel(), y)
            share /= share.sum(1, keepdims=True) + np.float32(1e-30)
            choice -= share
            if (y < 0).any():
                choice[y < 0] = share[y < 0] = 0
            _add(g["experts"], y, share[:, :EXPERTS])
            flat = hidden.reshape(-1, HIDDEN)
            g["choose"] += flat.T @ choice
            g["prior"] += choice.sum(0)
            to_hidden = ((choice @ p["choose"].T) * (flat > 0)).reshape(hidden.shape)
            weight /= total
            if (x < 0).any():
                weight *= (x >= 0)[:, None, :]
            found = np.zeros((len(x), 2 * SPAN, 4 * WIDTH), np.float32)  # for key, value, query and last id
            np.matmul(weight.transpose(0, 2, 1), to_hidden, out=found[:, :, WIDTH:2 * WIDTH])
            to_weight = np.matmul(to_hidden, value[:, :, :-1].transpose(0, 2, 1))
            to_weight -= np.einsum("ijk,ijk->ij", to_weight, weight)[:, :, None]
            to_weight *= weight
            np.matmul(to_weight.transpose(0, 2, 1), query, out=found[:, :, :WIDTH])
            np.matmul(to_weight, key, out=found[:, SPAN:, 2 * WIDTH:3 * WIDTH])
            found[:, SPAN:, 3 * WIDTH:] = to_hidden
            by_place += found.sum(0)
            found = found.reshape(-1, 4 * WIDTH)
            by_matrix += embed.take(x.ravel(), 0).T @ found
            _add(by_id, x.ravel(), found @ back)
        key, value, query, last = np.split(by_matrix + p["place"].T @ by_place, 4, axis=1)
        return g | {"key": key, "query": query * _SCALE, "value": value @ p["mixed"].T, "mixed": p["value"].T @ value, "last": last,
                    "bias": by_place[:, 3 * WIDTH:].sum(0), "embed": by_id[:-1], "place": by_place @ back, "experts": g["experts"][:-1]}

    def fit(self, inputs: np.ndarray, targets: np.ndarray, steps: int, batch: int = 256, rate: float = 0.005, seed: int = 0,
            learner: "Learner | None" = None) -> "Attention":
        """Learn from random batches of windows, at a rate that falls to zero."""
        draw = np.random.default_rng(seed)
        learner = learner or Learner(self)
        for step in range(steps):
            rows = draw.integers(0, len(inputs), batch)
            learner.step(self.gradients(inputs[rows], targets[rows]), (step + 2) ** -0.6, rate * (1 - step / steps))
        return self


class Learner:
    """Steps that change a model: stepwise EM for its experts and Adam for all else."""

    def __init__(self, model: Attention):
        self.model, self.expected, self.steps = model, model.emit.copy(), 0
        self.first, self.second = ({k: np.zeros_like(v) for k, v in model.p.items()} for _ in range(2))

    def step(self, sums: dict[str, np.ndarray], share: float, rate: float) -> None:
        """``sums`` are ``gradients``; ``share`` is their part in what the experts are expected to have given."""
        n = np.float32(max(1.0, float(sums["n"])))
        self.expected += np.float32(share) * (sums["experts"] / n - self.expected)
        self.model.emit = (self.expected + SMOOTHING) / (self.expected + SMOOTHING).sum(0)
        self.steps += 1
        for k, value in self.model.p.items():
            first, second, g = self.first[k], self.second[k], sums[k] / n
            first += 0.1 * (g - first)
            second += 0.01 * (g * g - second)
            value -= (rate * (first / (1 - 0.9 ** self.steps)) / (np.sqrt(second / (1 - 0.99 ** self.steps)) + 1e-8)).astype(np.float32)
        self.model.freeze()
