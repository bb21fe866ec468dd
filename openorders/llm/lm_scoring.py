"""Scoring documents by pseudo-likelihood.

A small network sees the tokens on both sides of a position, but not the token itself, and
predicts it among all tokens of the vocabulary: a Huffman tree over the corpus counts leads to
every token by a handful of yes-or-no decisions, each made from the context. A document's
score is the sum of the log-probabilities of all its tokens.

Training runs where the data is. Each task trains on every token of its documents, and the
tasks' weights are averaged. Texts are tokenized once; all later passes read numbers.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from openorders.llm.bin_packing import byte_tokenizer
from openorders.llm.common import documents, read_table, run_folder, stage

SIDE = 3
WIDTH = 16
ROUNDS = 1
LEARNING_RATE = 0.1

#: Positions that are learned together.
BATCH = 2048

#: Positions that are scored together; their number does not change a score.
SCORED = 4096

#: So many of the commonest decisions are computed for all positions at once, on the path or not.
COMMON = 20

#: Documents that a task holds as numbers at once.
DOCUMENTS = 500

#: The weights are averaged in so many slices, so that no task or message holds all tasks' weights.
SLICES = 256

OFFSETS = np.array([k for k in range(-SIDE, SIDE + 1) if k])


class TokenTree:
    """A Huffman tree: the decisions that lead to each token, commoner tokens by fewer."""

    def __init__(self, counts: np.ndarray):
        """``counts`` has each token's occurrences; a token that never occurs counts half."""
        tokens, weights = len(counts), np.maximum(counts, 0.5)
        heap = [(w, k) for k, w in enumerate(weights.tolist())]
        heapq.heapify(heap)
        self.lean = np.zeros(tokens - 1, np.float32)  # log-odds of each decision without any context
        parent, turn = np.zeros(2 * tokens - 1, np.int64), np.zeros(2 * tokens - 1, np.float32)
        for node in range(tokens - 1):
            (no, left), (yes, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[left, right]], turn[right] = tokens + node, 1
            self.lean[node] = np.log(yes / no)
            heapq.heappush(heap, (no + yes, tokens + node))
        paths, turns, at, owners = [], [], np.arange(tokens), np.arange(tokens)
        while len(at):
            inner = at != 2 * tokens - 2  # the root has no parent
            at, owners = at[inner], owners[inner]
            paths.append(np.stack([owners, parent[at] - tokens]))
            turns.append(turn[at])
            at = parent[at]
        owner, nodes = np.concatenate(paths, axis=1)
        order = np.argsort(owner, kind="stable")
        self.nodes, self.turns = nodes[order], np.concatenate(turns)[order]
        self.sizes = np.bincount(owner, minlength=tokens)
        self.starts = np.cumsum(self.sizes) - self.sizes
        # Nodes are numbered from rare to common, and each path starts at its rarest.
        self.common = max(0, tokens - 1 - COMMON)
        common, owner = self.nodes >= self.common, owner[order]
        self.outcomes = np.zeros((tokens, tokens - 1 - self.common), np.int8)  # yes 1, no -1, not on the path 0
        self.signs = 2 * self.turns - 1
        self.outcomes[owner[common], self.nodes[common] - self.common] = self.signs[common]
        self.rare = self.sizes - np.bincount(owner[common], minlength=tokens)
        # Small tables stay in the processor's cache; 16 bits hold every node.
        self.nodes, self.signs = self.nodes.astype(np.uint16), self.signs.astype(np.int8)

    def rare_decisions(self, tokens: np.ndarray) -> tuple[np.ndarray, list[int], np.ndarray, np.ndarray]:
        """The decisions that lead to ``tokens``, without the common ones: all first ones, all second ones, and so on.

        Which tokens have any, most first; how many of them have a first, a second and so on; and
        every decision's node and outcome (1 or -1).
        """
        sizes = self.rare.take(tokens)
        owners = np.argsort(~sizes.astype(np.uint8), kind="stable")
        having = (len(tokens) - np.cumsum(np.bincount(sizes)))[:-1].tolist()
        starts = self.starts.take(tokens.take(owners))
        at = np.concatenate([starts[:n] + k for k, n in enumerate(having)]) if having else np.zeros(0, np.int64)
        return owners, having, self.nodes.take(at), self.signs.take(at)


def _added_up(rows: np.ndarray, having: list[int], total: np.ndarray) -> None:
    """Add to ``total`` the rows of all first decisions, all second ones, and so on."""
    start = 0
    for n in having:
        total[:n] += rows[start:start + n]
        start += n


def _summed(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different ``keys`` and the sum of the rows of each."""
    keys = keys.astype(np.uint16)  # 16 bits hold every token, and sort much faster
    order = np.argsort(keys, kind="stable")
    keys = keys.take(order)
    firsts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    # Two columns are added as one complex number, which halves the number of short sums.
    return keys.take(firsts), np.add.reduceat(rows.take(order, axis=0).view(np.complex64), firsts, axis=0).view(np.float32)


def _log_chance(odds: np.ndarray) -> np.ndarray:
    """The logarithm of the chance with these log-odds, worked out in place; at least -20."""
    np.exp(np.minimum(np.negative(odds, out=odds), 20, out=odds), out=odds)
    odds += 1
    return np.negative(np.log(odds, out=odds), out=odds)


class WindowNetwork:
    """Decides a token's path through the tree from ``SIDE`` tokens before and after it."""

    def __init__(self, tree: TokenTree, weights: list[np.ndarray] | None = None):
        tokens, random = len(tree.sizes), np.random.default_rng(7)
        self.tree = tree
        if weights is None:  # at first, every decision leans as the counts do
            nodes = np.zeros((tokens - 1, WIDTH), np.float32)
            nodes[:, -1] = tree.lean
            weights = [random.normal(0, 0.3, (tokens + 1, WIDTH)).astype(np.float32), nodes,
                       random.normal(1, 0.3, (len(OFFSETS), WIDTH)).astype(np.float32)]
        self.vectors, self.nodes, self.places = self.weights = weights
        self.seen = [np.full(len(w), 1e-3, np.float32) for w in weights]

    def _around(self, text: np.ndarray) -> list[np.ndarray]:
        """The vectors at each of ``OFFSETS`` from all positions of ``text`` but the outer ``SIDE``."""
        vectors = self.vectors.take(text, axis=0)
        return [vectors[SIDE + k:len(text) - SIDE + k] for k in OFFSETS]

    def _hidden(self, around: list[np.ndarray]) -> np.ndarray:
        hidden, part = around[0] * self.places[0], np.empty_like(around[0])
        for vectors, place in zip(around[1:], self.places[1:]):
            hidden += np.multiply(vectors, place, out=part)
        np.tanh(hidden, out=hidden)
        hidden[:, -1] = 1
        return hidden

    def _log_chances(self, hidden: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        outcomes = self.tree.outcomes.take(tokens, axis=0).astype(np.float32)
        odds = hidden @ self.nodes[self.tree.common:].T
        found = np.einsum("nk,nk->n", _log_chance(np.multiply(odds, outcomes, out=odds)), np.abs(outcomes, out=outcomes))
        owners, having, nodes, signs = self.tree.rare_decisions(tokens)
        if having:
            own = hidden.take(np.concatenate([owners[:n] for n in having]), axis=0)
            odds = np.einsum("nd,nd->n", own, self.nodes.take(nodes, axis=0))
            total = np.zeros(len(tokens), np.float32)
            _added_up(_log_chance(odds * signs), having, total)
            found[owners] += total
        return found

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Of each token, given the tokens around it."""
        return self._log_chances(self._hidden([self.vectors.take(c, axis=0) for c in contexts.T]), tokens)

    def score(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Log-probabilities of the tokens at these places of ``text``, which has ``SIDE`` more on either side."""
        return self._log_chances(self._hidden(self._around(text)).take(at - SIDE, axis=0), text.take(at))

    def train(self, text: np.ndarray, at: np.ndarray) -> None:
        """One step towards the tokens at these places of ``text``, which has ``SIDE`` more on either side.

        Each row's step size falls with the squared gradients that it has seen.
        """
        around, tokens = self._around(text), text.take(at)
        hidden = self._hidden(around).take(at - SIDE, axis=0)
        common, outcomes = self.nodes[self.tree.common:], self.tree.outcomes.take(tokens, axis=0).astype(np.float32)
        missing = hidden @ common.T
        np.exp(np.multiply(missing, outcomes, out=missing), out=missing)
        missing += 1
        np.divide(outcomes, missing, out=missing)
        back, steps = missing @ common, [(1, slice(self.tree.common, None), missing.T @ hidden)]
        owners, having, nodes, signs = self.tree.rare_decisions(tokens)
        if having:
            own = hidden.take(np.concatenate([owners[:n] for n in having]), axis=0)
            decided = self.nodes.take(nodes, axis=0)
            missing = (signs / (1 + np.exp(np.einsum("nd,nd->n", own, decided) * signs)))[:, None]
            steps.append((1, *_summed(nodes, np.multiply(own, missing, out=own))))
            total = np.zeros_like(hidden)
            _added_up(np.multiply(decided, missing, out=decided), having, total)
            ranks = np.empty_like(owners)
            ranks[owners] = np.arange(len(owners))
            back += total.take(ranks, axis=0)
        # Every token is in the context of those around it, so their gradients are added up place by place.
        spread = np.zeros((len(text) + 2 * SIDE, WIDTH), np.float32)
        spread[at + SIDE] = back * (1 - hidden ** 2)  # 0 for the constant
        inner = spread[2 * SIDE:len(text)]
        steps.append((2, slice(None), np.stack([np.einsum("nd,nd->d", inner, vectors) for vectors in around])))
        gradient, part = np.zeros((2, len(text), WIDTH), np.float32)
        for k, place in zip(OFFSETS, self.places):
            gradient += np.multiply(spread[SIDE - k:SIDE - k + len(text)], place, out=part)
        steps.append((0, *_summed(text, gradient)))
        for which, rows, gradient in steps:
            self.seen[which][rows] += np.einsum("nd,nd->n", gradient, gradient) / WIDTH
            self.weights[which][rows] += (LEARNING_RATE / np.sqrt(self.seen[which][rows]))[:, None] * gradient


def _flat(column: pa.Array, edge: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of many documents with edges between them, where the tokens are, and whose they are."""
    texts = [np.frombuffer(blob.as_buffer(), "<u2") for blob in column]
    sizes = np.array([len(t) for t in texts], np.int64)
    owner = np.repeat(np.arange(len(texts)), sizes)
    at = np.arange(len(owner)) + SIDE * (owner + 1)
    flat = np.full(len(owner) + SIDE * (len(texts) + 1), edge, np.int64)
    flat[at] = np.concatenate(texts) if texts else []
    return flat, at, owner


def _stretches(flat: np.ndarray, at: np.ndarray, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``size`` tokens at a time with what lies around and between them, and where they are in that."""
    for k in range(0, len(at), size):
        part = at[k:k + size]
        yield flat[part[0] - SIDE:part[-1] + SIDE + 1], part - part[0] + SIDE


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, DOCUMENTS):
            yield batch.slice(start, DOCUMENTS)


def encoded(texts: DataFrame, tokenizer_path: str) -> DataFrame:
    """``doc_id, ids``: each text's tokens as little-endian 16-bit integers."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokenizer(tokenizer_path)
        for batch in _parts(batches):
            ids = [tokenizer.encode_to_numpy(t or "", allowed_special="all").astype("<u2").tobytes()
                   for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return texts.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def token_tree(ids: DataFrame, tokens: int) -> TokenTree:
    """The tree of a vocabulary of ``tokens``, by the counts of all encoded documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(tokens, np.int64)
        for batch in batches:
            for blob in batch.column("ids"):
                counts += np.bincount(np.frombuffer(blob.as_buffer(), "<u2"), minlength=tokens)
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["token", "n"])

    counts = np.zeros(tokens)
    for row in ids.select("ids").mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).collect():
        counts[row.token] = row.n
    return TokenTree(counts)


def train_network(ids: DataFrame, tree: TokenTree) -> WindowNetwork:
    """Train on every token of every encoded document and average the tasks' weights by what they have seen."""
    context, network = ids.sparkSession.sparkContext, WindowNetwork(tree)
    for _ in range(ROUNDS):
        start = context.broadcast((tree, network.weights))

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, trained = WindowNetwork(start.value[0], [w.copy() for w in start.value[1]]), 0
            for batch in _parts(batches):
                flat, at, _ = _flat(batch.column("ids"), len(start.value[0].sizes))
                for text, places in _stretches(flat, at, BATCH):
                    own.train(text, places)
                trained += len(at)
            if trained:
                slices = np.array_split(np.concatenate([w.reshape(-1) for w in own.weights]), SLICES)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(SLICES), pa.int64()), pa.array([trained] * SLICES, pa.int64()),
                     pa.array([s.tobytes() for s in slices], pa.binary())], ["slice", "n", "weights"])

        trained = ids.select("ids").mapInArrow(learn, "slice long, n long, weights binary")
        means = trained.repartition("slice").mapInArrow(_average, "slice long, weights binary").collect()
        if means:
            flat = np.concatenate([np.frombuffer(m.weights, np.float32) for m in sorted(means, key=lambda m: m["slice"])])
            ends = np.cumsum([w.size for w in network.weights])[:-1]
            network = WindowNetwork(tree, [p.reshape(w.shape).copy() for p, w in zip(np.split(flat, ends), network.weights)])
    return network


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, list] = {}
    for batch in batches:
        for which, n, blob in zip(*[c.to_pylist() for c in batch.columns]):
            total = sums.setdefault(which, [0, 0])
            total[0], total[1] = total[0] + n * np.frombuffer(blob, np.float32).astype(np.float64), total[1] + n
    for which, (total, n) in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([which], pa.int64()),
                                          pa.array([(total / n).astype(np.float32).tobytes()], pa.binary())],
                                         ["slice", "weights"])


def score_documents(ids: DataFrame, network: WindowNetwork) -> DataFrame:
    """``doc_id, n_tokens, log_likelihood, per_token`` of every encoded document."""
    model = ids.sparkSession.sparkContext.broadcast((network.tree, network.weights))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = WindowNetwork(*model.value)
        for batch in _parts(batches):
            flat, at, owner = _flat(batch.column("ids"), len(scorer.tree.sizes))
            found = [np.zeros(0), *[scorer.score(text, places) for text, places in _stretches(flat, at, SCORED)]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.bincount(owner, minlength=batch.num_rows), pa.int64()),
                 pa.array(np.bincount(owner, np.concatenate(found), batch.num_rows), pa.float64())],
                ["doc_id", "n_tokens", "log_likelihood"])

    return (ids.mapInArrow(score, "doc_id long, n_tokens long, log_likelihood double")
            .withColumn("per_token", F.expr("log_likelihood / nullif(n_tokens, 0)")))


def pseudo_likelihood(docs: DataFrame, tokenizer_path: str, folder: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per document: ``doc_id, n_tokens, log_likelihood, per_token``.

    Higher is more like the corpus; ``per_token`` compares texts of different lengths. Null and
    empty texts have no tokens, a sum of 0 and a null ``per_token``. Texts of any length count
    whole. Repeated rows each come back; an empty table gives no rows; other columns are not
    read. ``tokenizer_path`` must be readable on every executor; ``folder`` receives the tokens.
    """
    ids = stage(encoded(documents(docs, id_col, text_col), tokenizer_path), f"{folder}/tokens")
    tree = token_tree(ids, byte_tokenizer(tokenizer_path).n_vocab)
    return score_documents(ids, train_network(ids, tree))


def lm_scoring_job(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document of ``documents`` by a model of all of them."""
    return pseudo_likelihood(read_table(spark, folder, "documents"),
                             os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"),
                             run_folder(spark, "lm-scoring"))
