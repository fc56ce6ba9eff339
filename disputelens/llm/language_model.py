"""Score texts with a gated recurrent network over words.

The network reads a text word by word and predicts the next one. The output
is factored: first a class of words, then a word of the class, so a prediction
touches two short lists instead of the vocabulary. Words are in order of
frequency and classes grow, so that frequent words have the shortest lists. The most
frequent words are in these lists; all others are one entry, "rare", which is
spelled out by the smoothed frequency of the word among the rare ones.
Probabilities of all possible next words therefore add up to one.

Word counts and the network cover the whole training corpus. Spark tasks train
copies of the network on their texts with truncated backpropagation; after each
of a few rounds, which share out the texts, the copies are averaged. Scoring
reads whole texts in windows and carries the state from one to the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from disputelens.llm.text import Chunk, chunks
from disputelens.session import Scratch, cut_lineage

#: Class c has the 2 c + 1 entries from c * c on.
CLASSES = 128
ENTRIES = CLASSES * CLASSES
END, RARE = 0, 1
#: Rare words are read by their first letters, in so many groups.
GROUP_BITS = 8
HIDDEN = 16
#: Every text is in one round; the network's copies are averaged after each.
ROUNDS = 4
#: A copy learns from about so many tokens in a round, or from all there are.
COPY_TOKENS = 4_000_000
#: Tokens scored side by side, and of these the tokens whose output is computed at once.
SCORED, WINDOW = 800_000, 1 << 16
#: Tokens whose class is predicted at once, so that their scores stay in a core's cache.
BLOCK = 1 << 10


def _with_bias(weights: np.ndarray, bias: np.ndarray) -> tuple[np.ndarray, bool]:
    """One row per entry, its bias last, and whether a state can give any entry a score beyond 59."""
    rows = np.column_stack([weights, bias])
    # no number of a state is beyond one
    return rows, bool((np.abs(rows) @ np.ones(rows.shape[1], rows.dtype)).max() > 59)


def _predict(h: np.ndarray, weights: np.ndarray, clip: bool, target: np.ndarray, slope: bool) -> tuple:
    """Log-probability of each row's target among the same entries under softmax.

    The last column of ``h`` is one and meets the bias. With ``slope``, the
    second value is that of the negative log-probability in the scores of all
    entries.
    """
    x = h @ weights.T
    if clip:
        np.clip(x, -60, 60, out=x)
    places = np.arange(0, x.size, x.shape[1]) + target
    found = x.reshape(-1)[places]
    np.exp(x, out=x)
    sums = x @ np.ones(x.shape[1], x.dtype)
    found -= np.log(sums)
    if slope:
        x *= (1 / sums)[:, None]
        x.reshape(-1)[places] -= 1
    return found, x


class Network:
    """A gated recurrent layer with a class-factored output; parameters are float32 arrays."""

    def __init__(self, frequencies: np.ndarray, seed: int = 3):
        random = np.random.default_rng(seed)
        counts, first = np.maximum(frequencies, 0.5), np.arange(CLASSES) ** 2
        of_class = np.add.reduceat(counts, first)
        n = ENTRIES + (1 << GROUP_BITS)
        self.p = {
            "inputs": random.normal(0, 0.1, (n, 3 * HIDDEN)),
            "state": random.normal(0, 0.15, (HIDDEN, 3 * HIDDEN)),
            "classes": np.zeros((HIDDEN, CLASSES)),
            "class_bias": np.log(of_class / counts.sum()),
            "members": np.zeros((ENTRIES, HIDDEN)),
            "member_bias": np.log(counts / np.repeat(of_class, 2 * np.arange(CLASSES) + 1)),
        }
        self.p = {k: v.astype(np.float32) for k, v in self.p.items()}

    def parts(self) -> list[np.ndarray]:
        """All parameters in a row, cut into parts that tasks can average one by one."""
        numbers = np.concatenate([x.ravel() for x in self.p.values()])
        return np.split(numbers, range(1 << 15, len(numbers), 1 << 15))

    def load(self, numbers: np.ndarray) -> None:
        ends = np.cumsum([x.size for x in self.p.values()])
        self.p = {k: x.reshape(v.shape).copy() for (k, v), x in zip(self.p.items(), np.split(numbers, ends[:-1]), strict=True)}

    def cell(self) -> tuple[np.ndarray, np.ndarray]:
        """What ``step`` reads: inputs and state weights, apart for reset, keep and new."""
        return tuple(np.stack(np.split(self.p[k], 3, axis=1)) for k in ("inputs", "state"))

    @staticmethod
    def step(cell: tuple[np.ndarray, np.ndarray], h: np.ndarray, read: np.ndarray) -> tuple[np.ndarray, ...]:
        a, b = cell[0].take(read, axis=1), h @ cell[1]
        gates = a[:2]
        gates += b[:2]
        # the sigmoid, in place
        np.exp(np.negative(gates, out=gates), out=gates)
        gates += 1
        reset, keep = np.divide(1, gates, out=gates)
        new = a[2]
        new += reset * b[2]
        np.tanh(new, out=new)
        h = h - new
        h *= keep
        h += new
        return h, reset, keep, new, b[2]

    def output(self, h: np.ndarray, target: np.ndarray, grads: dict[str, np.ndarray] | None = None) -> tuple:
        """Log-probabilities of the targets, and with ``grads`` the slope of their negative sum in ``h``."""
        p, learn = self.p, grads is not None
        group = np.sqrt(target).astype(np.uint8)
        order = np.argsort(group, kind="stable")
        # in order of class, the words of one class are next to each other
        group, target = group[order].astype(np.int64), target[order]
        score, slope = np.empty(len(h), np.float32), np.empty_like(h) if learn else None
        biased = np.ones((len(h), HIDDEN + 1), np.float32)
        biased[:, :HIDDEN] = h[order]
        h = biased[:, :HIDDEN]
        classes, clip = _with_bias(p["classes"].T, p["class_bias"])
        for first in range(0, len(h), BLOCK):
            some = slice(first, first + BLOCK)
            score[some], x = _predict(biased[some], classes, clip, group[some], learn)
            if learn:
                grads["classes"] += h[some].T @ x
                grads["class_bias"] += x.sum(axis=0)
                slope[some] = x @ p["classes"].T
        members, clip = _with_bias(p["members"], p["member_bias"])
        ends = np.cumsum(np.bincount(group, minlength=CLASSES)).tolist()
        for c, (first, end) in enumerate(zip([0, *ends], ends, strict=False)):
            if first == end:
                continue
            some, own = slice(first, end), slice(c * c, (c + 1) ** 2)
            found, x = _predict(biased[some], members[own], clip, target[some] - c * c, learn)
            score[some] += found
            if learn:
                grads["members"][own] += x.T @ h[some]
                grads["member_bias"][own] += x.sum(axis=0)
                slope[some] += x @ p["members"][own]
        if learn:
            slope[order] = slope.copy()
        score[order] = score.copy()
        return score, slope

    def train(self, read: np.ndarray, write: np.ndarray, window: int = 24, rate: float = 0.01, last: float = 0.001) -> None:
        """One pass over a token sequence, cut into parallel streams, with backpropagation within windows.

        The step size falls from ``rate`` to ``last``.
        """
        streams = int(np.clip(np.sqrt(len(read)) / 3, 1, 1024))
        steps = -(-len(read) // streams)
        # the last stream is filled up from the beginning
        read, write = (np.resize(x, steps * streams).reshape(streams, steps).T for x in (read, write))
        mean, square = ({k: np.zeros_like(v) for k, v in self.p.items()} for _ in range(2))
        h, cell = np.zeros((streams, HIDDEN), np.float32), self.cell()
        for n, first in enumerate(range(0, steps, window), 1):
            grads, saved, states = {k: np.zeros_like(v) for k, v in self.p.items() if k != "inputs"}, [], []
            for x in read[first : first + window]:
                before = h * (x != END)[:, None]  # a new text starts from nothing
                h, *gates = self.step(cell, before, x)
                saved.append((before, *gates))
                states.append(h)
            _, slopes = self.output(np.concatenate(states), write[first : first + window].ravel().astype(int), grads)
            before, reset, keep, new, inner = map(np.stack, zip(*saved, strict=True))
            of_new, of_keep = (1 - keep) * (1 - new * new), (before - new) * keep * (1 - keep)
            of_reset = inner * reset * (1 - reset)
            slopes, back = slopes.reshape(new.shape), np.zeros_like(h)
            d_states, d_news = np.empty((*new.shape[:2], 3 * HIDDEN), np.float32), np.empty_like(new)
            for t in range(len(states) - 1, -1, -1):
                d = slopes[t] + back
                d_new = np.multiply(d, of_new[t], out=d_news[t])
                np.concatenate([d_new * of_reset[t], d * of_keep[t], d_new * reset[t]], axis=1, out=d_states[t])
                back = (d * keep[t] + d_states[t] @ self.p["state"].T) * (read[first + t] != END)[:, None]
            grads["state"] += before.reshape(-1, HIDDEN).T @ d_states.reshape(-1, 3 * HIDDEN)
            # inputs are added to the state's part, but for what the reset gate lets through
            d_inputs = d_states
            d_inputs[:, :, 2 * HIDDEN :] = d_news
            words = read[first : first + window].ravel()
            order = np.argsort(words, kind="stable")
            starts = np.flatnonzero(np.append(True, np.diff(words[order]) != 0))
            found = words[order[starts]]
            grads["inputs"] = np.add.reduceat(d_inputs.reshape(-1, 3 * HIDDEN)[order], starts, axis=0)
            for k, g in grads.items():
                rows = found if k == "inputs" else slice(None)  # only words that were read learn to be read
                g /= streams
                m = mean[k][rows]
                m += 0.1 * (g - m)
                s = square[k][rows]
                s += 0.01 * (np.square(g, out=g) - s)
                if k == "inputs":
                    mean[k][rows], square[k][rows] = m, s
                size = np.sqrt(s / (1 - 0.99**n), out=g)
                size += 1e-6
                change = np.divide(m, size, out=size)
                change *= (rate + (last - rate) * first / steps) / (1 - 0.9**n)
                self.p[k][rows] -= change
            cell[0][:, found] = np.stack(np.split(self.p["inputs"][found], 3, axis=1))
            cell = cell[0], np.stack(np.split(self.p["state"], 3, axis=1))

    def score(self, read: np.ndarray, write: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Natural log-probability of every text; text i is tokens first[i] to first[i + 1].

        All texts are read side by side. Their states go on from one window to
        the next, each of about ``WINDOW`` tokens.
        """
        sizes = np.diff(first)
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = first[:-1][order], sizes[order]
        # texts longer than t, for every t
        active = len(sizes) - np.cumsum(np.bincount(sizes, minlength=1))[:-1]
        total, h, cell = np.zeros(len(order)), np.zeros((len(order), HIDDEN), np.float32), self.cell()
        cuts = np.flatnonzero(np.diff(np.cumsum(active) // WINDOW)) + 1
        for steps in np.split(np.arange(len(active)), cuts):
            states, tokens = [], []
            for t in steps.tolist():
                now = starts[: active[t]] + t
                h = self.step(cell, h[: active[t]], read[now])[0]
                states.append(h)
                tokens.append(now)
            if states:
                found, _ = self.output(np.concatenate(states), write[np.concatenate(tokens)])
                texts = np.concatenate([np.arange(active[t]) for t in steps])
                total += np.bincount(texts, found, len(total))
        out = np.zeros(len(order))
        out[order] = total
        return out


def _find(sorted_hashes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the hashes are in a sorted list, and their places in it."""
    if not len(sorted_hashes):
        return np.zeros(0, int), np.zeros(0, int)
    at = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    known = np.flatnonzero(sorted_hashes[at] == hashes)
    return known, at[known]


@dataclass
class WordModel:
    """Frequent words by hash with their counts and place in the network, totals, and the network."""

    hashes: np.ndarray
    counts: np.ndarray
    places: np.ndarray
    tokens: int
    distinct: int
    texts: int
    rare_tokens: int
    rare_distinct: int
    network: Network | None = None

    @cached_property
    def named(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes, counts and places of the words that the network tells apart: a short list, searched first."""
        own = self.places != RARE
        return self.hashes[own], self.counts[own], self.places[own]

    def look_up(self, chunk: Chunk, count_rare: bool = True) -> tuple[np.ndarray, ...]:
        """Of all words of a chunk with an end after each text: hash, count (-1 unless frequent), input and output.

        The last array has the tokens of each text. Without ``count_rare``,
        only words that the network tells apart have a count.
        """
        words = chunk.words(lower=True)
        hashes = words.hashes()
        counts, output = np.full(len(hashes), -1), np.full(len(hashes), RARE)
        known, at = _find(self.named[0], hashes)
        counts[known], output[known] = self.named[1][at], self.named[2][at]
        if count_rare:
            rare = np.flatnonzero(output == RARE)
            known, at = _find(self.hashes, hashes[rare])
            counts[rare[known]] = self.counts[at]
        second = words.data[np.minimum(words.start + 1, words.end - 1)]
        groups = (words.data[words.start].astype(np.int64) * 37 + second) % (1 << GROUP_BITS)
        read = np.where(output == RARE, ENTRIES + groups, output)
        ends = words.first[1:]
        hashes, counts = np.insert(hashes, ends, 0), np.insert(counts, ends, self.texts)
        return hashes, counts, np.insert(read, ends, END), np.insert(output, ends, END), words.counts + 1


def _shifted(read: np.ndarray) -> np.ndarray:
    """What the network reads before each token; every text begins after an end."""
    return np.append(np.array(END, read.dtype), read[:-1]) if len(read) else read


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        # megabytes at a time: enough to fold most repeats, little to hold
        for chunk in chunks(batch.column(0), 4 << 20):
            words, n = np.unique(chunk.words(lower=True).hashes(), return_counts=True)
            yield pa.record_batch({"word": words.view(np.int64), "n": n})


def _train_network(model: WordModel, train: DataFrame, text: str) -> None:
    """Train the network of ``model`` on every text of ``train``, in Spark tasks."""
    context = train.sparkSession.sparkContext
    words = context.broadcast(model)

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = TaskContext.get().partitionId()
        for batch in batches:
            for chunk in chunks(batch.column(0)):
                read = words.value.look_up(chunk, count_rare=False)[2]
                yield pa.record_batch({"round": pa.array([turn % ROUNDS]), "read": pa.array([read.astype("<u2").tobytes()])})
                turn += 1

    def learn(batches: Iterator[pa.RecordBatch], network: Broadcast) -> Iterator[pa.RecordBatch]:
        copy, rates = deepcopy(network.value)
        total, held = 0, []

        def train_held() -> int:
            read = np.concatenate(held)
            copy.train(_shifted(read), np.where(read < ENTRIES, read, RARE), rate=rates[0], last=rates[1])
            held.clear()
            return len(read)

        for batch in batches:
            for row in batch.column(0):
                held.append(np.frombuffer(row.as_py(), "<u2"))
                # what is held stays small however much the task has to read
                if sum(map(len, held)) > COPY_TOKENS:
                    total += train_held()
        total += train_held() if held else 0
        if total:
            parts = [x.astype("<f4").tobytes() for x in copy.parts()]
            yield pa.record_batch({"part": np.arange(len(parts)), "tokens": np.full(len(parts), total), "numbers": parts})

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, tokens = {}, {}
        for batch in batches:
            for part, n, numbers in zip(*batch.columns, strict=True):
                part, n = part.as_py(), n.as_py()
                sums[part] = sums.get(part, 0) + n * np.frombuffer(numbers.as_py(), "<f4").astype(float)
                tokens[part] = tokens.get(part, 0) + n
        if sums:
            means = [(x / tokens[part]).astype("<f4").tobytes() for part, x in sums.items()]
            yield pa.record_batch({"part": np.array(list(sums)), "numbers": means})

    with Scratch("network") as scratch:
        texts = scratch.table(train.select(text).mapInArrow(tokenise, "round long, read binary"))
        copies = max(1, round(model.tokens / ROUNDS / COPY_TOKENS))
        for n in range(ROUNDS):
            shared = context.broadcast((model.network, [0.01 * (1 - 0.9 * x / ROUNDS) for x in (n, n + 1)]))
            some = texts.where(F.col("round") == n).select("read").coalesce(copies)
            learned = some.mapInArrow(partial(learn, network=shared), "part long, tokens long, numbers binary")
            parts = learned.repartition(len(model.network.parts()), "part").mapInArrow(average, "part long, numbers binary")
            found = sorted(parts.collect())
            if found:
                model.network.load(np.concatenate([np.frombuffer(x.numbers, "<f4") for x in found]))
            shared.destroy()


def fit(train: DataFrame, text: str = "text", most_frequent: int = 1 << 19) -> tuple[WordModel, DataFrame]:
    """Count all words of ``train`` and train the network on all its texts.

    Returns the model, with the counts of at most ``most_frequent`` words, and
    the table of all counts (``word`` as hash, ``n``). Null texts are empty.
    """
    counted = train.select(text).mapInArrow(_count_words, "word long, n long")
    counts = cut_lineage(counted.groupBy("word").agg(F.sum("n").alias("n")), "word_counts")
    texts = train.count()
    # counts of counts: the lowest count whose words, with all more frequent ones, still fit
    levels = counts.groupBy("n").agg(F.count("*").alias("words")).where("n > 1").orderBy(F.desc("n"))
    total, least = 0, None
    for row in levels.toLocalIterator():
        total += row.words
        if total > most_frequent:
            break
        least = row.n
    frequent = counts.where(F.col("n") >= (least or 1 << 62)).toArrow().to_pandas()
    frequent = frequent.sort_values(["n", "word"], ascending=False)
    sums = counts.agg(F.sum("n"), F.count("*")).first()
    in_network = frequent.head(ENTRIES - 2)
    places = np.full(len(frequent), RARE)
    places[: len(in_network)] = np.arange(2, len(in_network) + 2)
    words = frequent["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    tokens, distinct = (sums[0] or 0) + texts, sums[1] + (texts > 0)
    rare = (sums[0] or 0) - int(in_network["n"].sum())
    model = WordModel(
        words[order],
        frequent["n"].to_numpy(np.int64)[order],
        places[order],
        tokens,
        distinct,
        texts,
        rare,
        sums[1] - len(in_network),
    )
    frequencies = np.zeros(ENTRIES)
    frequencies[: len(in_network) + 2] = [texts, rare, *in_network["n"]]
    model.network = Network(frequencies)
    _train_network(model, train, text)
    return model, counts


def score_texts(docs: DataFrame, model: WordModel, counts: DataFrame, text: str = "text") -> DataFrame:
    """Score every text; returns the other columns of ``docs`` with the scores.

    ``n_tokens`` (words and one end), ``n_known`` (seen in training),
    ``train_tokens``, ``base_score`` (log10 probability by smoothed word
    frequency alone) and ``score`` (log10 probability by the network). A null
    text is empty and has its end only. Input columns of these names are
    replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(model: WordModel, held: list[tuple[np.ndarray, ...]]) -> pa.Array:
        if not held:
            held = [(np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 4)]
        hashes, n, read, write, sizes = map(np.concatenate, zip(*held, strict=True))
        first = np.append(0, np.cumsum(sizes))
        text_of = np.repeat(np.arange(len(sizes)), sizes)
        logs, rare = np.where(n >= 0, np.log10(np.maximum(n, 0) + 0.1), 0), write == RARE
        rest = n < 0
        known, logs, rare_logs, n_rare = (np.bincount(text_of, w, len(sizes)) for w in (n > 0, logs, logs * rare, rare))
        score = model.network.score(_shifted(read), write, first) / np.log(10)
        offsets = np.append(0, np.cumsum(np.bincount(text_of[rest], minlength=len(sizes))))
        lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(hashes[rest].view(np.int64)))
        columns = [sizes, known.astype(np.int64), logs, rare_logs, n_rare.astype(np.int64), score]
        names = ["n_tokens", "n_known", "logs", "rare_logs", "n_rare", "score", "rest"]
        return pa.StructArray.from_arrays([*map(pa.array, columns), lists], names=names)

    @F.arrow_udf("n_tokens long, n_known long, logs double, rare_logs double, n_rare long, score double, rest array<long>")
    def run(texts: pa.Array) -> pa.Array:
        model, parts, held = shared.value, [], []
        for chunk in chunks(texts):
            held.append(model.look_up(chunk))
            # many texts at once keep the network's matrices large
            if sum(len(x[0]) for x in held) > SCORED:
                parts.append(scored(model, held))
                held = []
        if held or not parts:
            parts.append(scored(model, held))
        return pa.concat_arrays(parts)

    added = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    others = [c for c in docs.columns if c not in (text, *added)]
    with Scratch("scores") as scratch:
        found = docs.select(*others, F.monotonically_increasing_id().alias("_row"), run(text).alias("_found"))
        found = scratch.table(found)
        # words outside the shared list get their counts by a join
        rest = found.select("_row", F.explode("_found.rest").alias("word")).groupBy("_row", "word").count()
        seen = rest.join(counts, "word", "left").select("_row", "count", F.coalesce("n", F.lit(0)).alias("n"))
        rest = seen.groupBy("_row").agg(
            F.sum(F.col("count") * F.log10(F.col("n") + 0.1)).alias("_logs"),
            F.sum(F.when(F.col("n") > 0, F.col("count")).otherwise(0)).alias("_known"),
        )
        both = found.join(rest, "_row", "left").na.fill(0, ["_logs", "_known"])
        size = float(np.log10(max(model.tokens + 0.1 * (model.distinct + 1), 0.1)))
        rare_size = float(np.log10(max(model.rare_tokens + 0.1 * (model.rare_distinct + 1), 0.1)))
        x = F.col("_found")
        return scratch.result(
            both.select(
                *others,
                x.n_tokens.alias("n_tokens"),
                (x.n_known + F.col("_known")).alias("n_known"),
                F.lit(model.tokens).cast("long").alias("train_tokens"),
                (x.logs + F.col("_logs") - x.n_tokens * size).alias("base_score"),
                (x.score + x.rare_logs + F.col("_logs") - x.n_rare * rare_size).alias("score"),
            )
        )
