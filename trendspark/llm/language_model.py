"""Scoring texts with a log-bilinear language model.

Each frequent word has vectors of its own, and so has the end of a text; the vocabulary grows with the
corpus.  Other words share entries by their endings, and within such an entry a word has the share of
its count.  The model predicts an entry from the two before it in two steps, first its group and then
the entry within the group, so the probabilities of all words sum to one at a cost that grows with the
square root of the vocabulary.  Spark tasks train it with noise-contrastive estimation on all training texts;
after each pass the weights of the tasks are averaged.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil, isqrt
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from trendspark.llm.text import documents, stored

#: The first entries of the vocabulary: the end of a text, then those shared by words without their own.
END, SHARED = 0, 32
SIZE = 16
SMOOTHING = 0.1
#: The vocabulary has this many words for each unit of the square root of the number of training words.
GROWTH = 10
PASSES = 2
#: Small corpora are gone over again within a pass until about so many tokens are seen.
LEAST_TOKENS = 3_000_000
#: Weights travel between tasks in slices of this many numbers.
_SLICE = 1 << 16
_CHUNK = 1 << 15
#: So many texts are turned into trigrams at a time.
_TEXTS = 500


def words(text: str) -> list[bytes]:
    """The words of a text, with A-Z in lower case."""
    return text.encode().lower().split()


def shared_entry(word: bytes) -> int:
    """The entry of a word that has none of its own."""
    return 1 + crc32(word[-2:]) % (SHARED - 1)


def _row_sums(index: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of ``index`` and the sum of the rows of each."""
    order = np.argsort(index, kind="stable")
    ordered = index[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    return ordered[starts], np.add.reduceat(rows[order], starts)


class Model:
    """The weights over a vocabulary with the given counts; all are views of the vector ``flat``.

    Entry k belongs to group k modulo the number of groups, so frequent entries are spread over the groups.
    The last column of ``entry`` and ``group`` is a bias, which starts at the share by count.
    """

    def __init__(self, counts: np.ndarray, flat: np.ndarray | None = None, seed: int = 0):
        n = len(counts)
        self.groups = isqrt(n - 1) + 1
        shapes = [(2 * n, SIZE), (n, SIZE + 1), (self.groups, SIZE + 1)]
        ends = np.cumsum([a * b for a, b in shapes])
        fresh = flat is None
        if fresh:
            flat = np.random.default_rng(seed).normal(0, 0.1, ends[-1]).astype(np.float32)
        self.flat, self.n = flat, n
        self.context, self.entry, self.group = (
            part.reshape(shape) for part, shape in zip(np.split(flat, ends[:-1]), shapes)
        )
        mass, of = counts + 1.0, np.arange(n) % self.groups
        total = np.bincount(of, mass, self.groups)
        self.entry_share = np.log(mass / total[of]).astype(np.float32)
        self.group_share = np.log(total / total.sum()).astype(np.float32)
        self.by_group = np.argsort(of, kind="stable")
        self.upto = np.cumsum(mass[self.by_group])
        self.total, self.before = total, np.cumsum(total) - total
        if fresh:
            self.entry[:, -1], self.group[:, -1] = self.entry_share, self.group_share
        self.squares = [np.ones(a, np.float32) for a, _ in shapes]

    def _predicted(self, trigrams: np.ndarray) -> np.ndarray:
        context = self.context[trigrams[0]] + self.context[self.n + trigrams[1]]
        return np.concatenate([context, np.ones((len(context), 1), np.float32)], axis=1)

    def _move(self, part: int, index: np.ndarray, gradient: np.ndarray, rate: float) -> None:
        rows, total = _row_sums(index, gradient)
        self.squares[part][rows] += (total * total).mean(1)
        (self.context, self.entry, self.group)[part][rows] -= rate * total / np.sqrt(self.squares[part][rows])[:, None]

    def learn(self, trigrams: np.ndarray, rng: np.random.Generator, rate: float = 0.1, batch: int = 4096,
              noise: int = 32, near: int = 2) -> None:
        """One step for each batch of ``trigrams`` (three rows of entries), in random order."""
        shuffled = trigrams[:, rng.permutation(trigrams.shape[1])]
        for k in range(0, shuffled.shape[1], batch):
            drawn = shuffled[:, k : k + batch]
            seen, predicted = drawn[2], self._predicted(drawn)
            # The error of telling the seen group, and each noise group, from noise.
            group = seen % self.groups
            false = rng.choice(self.groups, noise, p=self.total / self.total.sum())
            offset = self.group_share + np.float32(np.log(noise))
            true_error = 1 / (1 + np.exp(offset[group] - (predicted * self.group[group]).sum(1))) - 1
            false_error = 1 / (1 + np.exp(offset[false] - predicted @ self.group[false].T))
            back = true_error[:, None] * self.group[group] + false_error @ self.group[false]
            group_index = np.concatenate([group, false])
            group_gradient = np.concatenate([true_error[:, None] * predicted, false_error.T @ predicted])
            # The same for the entry, with noise from its own group.
            place = self.before[group] + rng.random((near, len(seen))) * self.total[group]
            other = self.by_group[np.minimum(np.searchsorted(self.upto, place, side="right"), self.n - 1)]
            index = np.concatenate([seen[None], other])
            vectors = self.entry[index]
            error = 1 / (1 + np.exp(self.entry_share[index] + np.float32(np.log(near)) - (vectors * predicted).sum(2)))
            error[0] -= 1
            back += (error[:, :, None] * vectors).sum(0)
            self._move(2, group_index, group_gradient, rate)
            self._move(1, index.ravel(), (error[:, :, None] * predicted).reshape(-1, SIZE + 1), rate)
            self._move(0, np.concatenate([drawn[0], self.n + drawn[1]]), np.tile(back[:, :-1], (2, 1)), rate)

    def log_probabilities(self, trigrams: np.ndarray) -> np.ndarray:
        """The log10 probability of the third entry of each trigram after the first two."""
        found = np.zeros(trigrams.shape[1], np.float64)
        for k in range(0, len(found), _CHUNK):
            part = trigrams[:, k : k + _CHUNK]
            group = part[2] % self.groups
            order = np.argsort(group, kind="stable")
            part, group = part[:, order], group[order]
            predicted = self._predicted(part)
            logs = _log_share(predicted @ self.group.T, group)
            edges = np.searchsorted(group, np.arange(self.groups + 1))
            for g in np.flatnonzero(edges[1:] > edges[:-1]).tolist():
                rows = slice(edges[g], edges[g + 1])
                logs[rows] += _log_share(predicted[rows] @ self.entry[g :: self.groups].T, part[2, rows] // self.groups)
            found[k + order] = logs
        return found / np.log(10)


def _log_share(scores: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """The logarithm of the chosen column's share of each row."""
    scores -= scores.max(1, keepdims=True)
    own = scores[np.arange(len(scores)), chosen]
    return own - np.log(np.exp(scores, out=scores).sum(1))


@dataclass(frozen=True)
class Vocabulary:
    """The frequent words by rank, and their counts."""

    rank: dict[bytes, int]
    counts: np.ndarray

    def entries(self, tokens: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The entry of each token and of the end, and each token's rank (-1: not frequent)."""
        ranks = np.array([self.rank.get(w, -1) for w in tokens], np.int64)
        entries = np.append(ranks + SHARED, END)
        for k in np.flatnonzero(ranks < 0).tolist():
            entries[k] = shared_entry(tokens[k])
        return entries, ranks


def _trigrams(texts: list[np.ndarray]) -> np.ndarray:
    """Each entry with the two before it, as three rows; texts start after an end."""
    padded = [np.concatenate([[END, END], t]) for t in texts]
    return np.concatenate([np.stack([p[:-2], p[1:-1], p[2:]]) for p in padded], axis=1)


def train(learned: DataFrame, vocabulary, counts: np.ndarray, tokens: int) -> np.ndarray:
    """The weights after PASSES over the texts of ``learned``; ``vocabulary`` is a broadcast one."""
    context = learned.sparkSession.sparkContext
    flat = Model(counts).flat
    repeats = min(50, ceil(LEAST_TOKENS / max(tokens, 1)))
    shared_counts = context.broadcast(counts)
    for step in range(PASSES):
        start = context.broadcast(flat)

        def learn(batches, start=start, step=step):
            model, rng, seen = Model(shared_counts.value, start.value.copy()), np.random.default_rng(step), 0
            for batch in batches:
                texts = batch.column(0).to_pylist()
                for k in range(0, len(texts), _TEXTS):
                    trigrams = _trigrams([vocabulary.value.entries(words(t))[0] for t in texts[k : k + _TEXTS]])
                    for _ in range(repeats):
                        model.learn(trigrams, rng, rate=0.1 / (1 + step))
                    seen += trigrams.shape[1]
            for k in range(0, len(model.flat) if seen else 0, _SLICE):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([k]), pa.array([seen]), pa.array([model.flat[k : k + _SLICE].tobytes()])], ["at", "n", "part"]
                )

        def average(table):
            weights = table["n"].to_numpy() / table["n"].to_numpy().sum()
            mean = sum(w * np.frombuffer(p.as_py(), np.float32) for w, p in zip(weights, table["part"]))
            return pa.table({"at": table["at"][:1], "part": pa.array([mean.astype(np.float32).tobytes()])})

        # One task for each core, so that each has many texts to learn from.
        parts = (
            learned.select("text").coalesce(context.defaultParallelism).mapInArrow(learn, "at long, n long, part binary")
            .groupBy("at").applyInArrow(average, "at long, part binary").collect()
        )
        if parts:
            flat = np.concatenate([np.frombuffer(r.part, np.float32) for r in sorted(parts, key=lambda r: r["at"])])
    return flat


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    Scores are log10 probabilities of the whole text and its end: ``base_score`` by the smoothed
    share of each token alone, ``score`` by the model.  ``training`` holds the texts to learn from.
    A null or empty text is an end only.  Repeated rows are scored alike.  Without training texts no token
    is known.
    """
    learned = documents(training)

    def count_words(batches):
        for batch in batches:
            seen: dict[bytes, int] = {}
            for text in batch.column(0).to_pylist():
                for word in words(text):
                    seen[word] = seen.get(word, 0) + 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"]
            )

    counts = stored(
        learned.select("text").mapInArrow(count_words, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")),
        "language_model",
    )
    texts_learned = learned.count()
    total_words = counts.agg(F.sum("n")).first()[0] or 0
    frequent = counts.orderBy(F.desc("n"), "word").limit(GROWTH * isqrt(total_words)).toArrow()
    vocabulary = Vocabulary(
        {w: k for k, w in enumerate(frequent["word"].to_pylist())}, frequent["n"].to_numpy().astype(float)
    )
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def entry_sizes(batches):
        for batch in batches:
            entries = [-1 if w in shared.value.rank else shared_entry(w) for w in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(entries, pa.int64()), batch.column(1)], ["entry", "n"])

    sizes = counts.mapInArrow(entry_sizes, "entry long, n long").groupBy("entry").agg(
        F.sum("n").alias("n"), F.count("*").alias("distinct")
    ).collect()
    train_tokens = total_words + texts_learned
    distinct = sum(r.distinct for r in sizes) + (texts_learned > 0)
    entry_counts = np.concatenate([np.zeros(SHARED), vocabulary.counts])
    entry_counts[END] = texts_learned
    entry_total = np.full(SHARED, np.log10(SMOOTHING))
    for row in sizes:
        if row.entry >= 0:
            entry_counts[row.entry] = row.n
            entry_total[row.entry] = np.log10(row.n + SMOOTHING * (row.distinct + 1))
    flat = docs.sparkSession.sparkContext.broadcast(train(learned, shared, entry_counts, train_tokens))
    end_count = float(np.log10(texts_learned + SMOOTHING))

    def score(texts: pa.Array) -> pa.Array:
        known, rows, entries = np.log10(shared.value.counts + SMOOTHING), [], []
        for text in texts.to_pylist():
            tokens = words(text)
            found, ranks = shared.value.entries(tokens)
            entries.append(found)
            rows.append({
                "n_tokens": len(found),
                "n_known": int((ranks >= 0).sum()) + (texts_learned > 0),
                "base": float(known[ranks[ranks >= 0]].sum()) + end_count,
                "model": -float(entry_total[found[:-1][ranks < 0]].sum()),
                "rare": [tokens[k] for k in np.flatnonzero(ranks < 0)],
            })
        model = Model(entry_counts, flat.value)
        for k in range(0, len(rows), _TEXTS):
            part = entries[k : k + _TEXTS]
            starts = np.cumsum([0, *(len(e) for e in part[:-1])])
            logs = np.add.reduceat(model.log_probabilities(_trigrams(part)), starts)
            for row, gain in zip(rows[k : k + _TEXTS], logs.tolist()):
                row["model"] += gain
        return pa.array(rows, pa.struct([
            ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base", pa.float64()), ("model", pa.float64()),
            ("rare", pa.list_(pa.binary())),
        ]))

    scorer = F.arrow_udf(score, "struct<n_tokens:bigint,n_known:bigint,base:double,model:double,rare:array<binary>>")
    scored = stored(
        documents(docs).select("doc_id", scorer("text").alias("s"))
        .select("doc_id", "s.*", F.monotonically_increasing_id().alias("row")),
        "language_model",
    )
    rare = scored.select("row", F.explode("rare").alias("word")).select("row", F.xxhash64("word").alias("word"))
    # A rare word counts as unknown, log10 of SMOOTHING, unless the join finds its count.
    gain = F.log10(F.col("n") + SMOOTHING) - float(np.log10(SMOOTHING))
    found = (
        rare.join(counts.select(F.xxhash64("word").alias("word"), "n"), "word")
        .groupBy("row").agg(F.sum(gain).alias("gain"), F.count("*").alias("found"))
    )
    rest = F.size("rare") * float(np.log10(SMOOTHING)) + F.coalesce("gain", F.lit(0.0))
    total = float(np.log10(train_tokens + SMOOTHING * (distinct + 1)))
    return scored.join(found, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("found", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("base") + rest - F.col("n_tokens") * total).alias("base_score"),
        (F.col("model") + rest).alias("score"),
    )
