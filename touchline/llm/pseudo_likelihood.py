"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each token is masked in turn and predicted from its left and right context; a document's score is
the sum of these log-probabilities. Tokens are lower-cased words and runs of punctuation. A window
network predicts the token using a hierarchical softmax conditioned on the context at every level.

There are no out-of-vocabulary tokens. Each common token has its own leaf, and all others are hashed
into the remaining million leaves. Rare tokens that collide split the leaf's probability in
proportion to their corpus counts (computed with a shuffle), so vocabulary probabilities sum to 1.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, explode, log

from touchline.llm import arrays
from touchline.llm.corpus import (
    split_into_blocks,
    document_texts,
    map_blocks,
    share,
    sum_over_tasks,
)
from touchline.llm.window_network import (
    BRANCHES,
    GradientDescent,
    TreePaths,
    TokenTree,
    WindowNetwork,
)
from touchline.llm.words import NON_SPACE, Words, split_words
from touchline.sources.scratch import materialize

_COUNTING_BYTES = 32 << 20
_SCORING_BATCH_SIZE = 1024


@dataclass(frozen=True)
class MaskedTrainingConfig:
    """Hyperparameters for the masked language model.

    The top `common_tokens` tokens get dedicated leaves in a 16-ary tree of depth `levels`. As
    context, the top `embedded_tokens` get dedicated embeddings, and the rest are hashed into the
    same number of shared embeddings.

    Training covers every token in the corpus over `phases` phases: each task trains on its own
    partition, and parameters are averaged across tasks after each phase. If the corpus has fewer
    than `least_examples` tokens, each phase makes multiple passes, up to `most_passes`.
    """

    common_tokens: int = 65_000
    embedded_tokens: int = 8192
    levels: int = 5
    reach: int = 2
    embedding: int = 16
    hidden: int = 32
    phases: int = 4
    batch: int = 1024
    learning_rate: float = 0.01
    embedding_rate: float = 0.2
    least_examples: int = 4_000_000
    most_passes: int = 20
    seed: int = 0

    def __post_init__(self) -> None:
        if self.common_tokens >= self.leaves or self.embedding % 2:
            raise ValueError(
                "Rare tokens need some leaves, and embeddings an even size."
            )

    @property
    def leaves(self) -> int:
        return BRANCHES**self.levels


def pseudo_likelihood(
    documents: DataFrame, config: MaskedTrainingConfig = MaskedTrainingConfig()
) -> DataFrame:
    """Train a masked language model on all documents and score each one.

    Returns `n_tokens`, `log_likelihood` and `pseudo_perplexity`, plus `unigram_perplexity` as a
    baseline without context. Null or blank text has no tokens, a log-likelihood of 0 and null
    perplexities. Identical texts get identical scores; as in any parallel training, the exact
    values depend on the input partitioning.

    Texts are not truncated. Rows with a null id are dropped, duplicate ids keep the maximum text,
    other columns are ignored, and empty input returns an empty result.
    """
    spark = documents.sparkSession
    texts = document_texts(documents)
    common = share(spark, pd.Index(_most_frequent_tokens(texts, config.common_tokens)))
    encode = partial(_encode_token_ranks, common=common, leaves=config.leaves)
    encoded = materialize(
        map_blocks(texts, encode, "doc_id long, ranks binary, rare array<long>")
    )
    count_ranks = partial(_count_ranks, leaves=config.leaves)
    counts = sum_over_tasks(encoded.select("ranks"), count_ranks, config.leaves)
    model = _MaskedModel(counts, len(common.value), config)
    broadcast_model = share(spark, model)
    broadcast_parameters = share(
        spark, _train(encoded.select("ranks"), model, broadcast_model)
    )
    scored = map_blocks(
        encoded.select("doc_id", "ranks"),
        lambda block: broadcast_model.value.score(block, broadcast_parameters.value),
        "doc_id long, n_tokens long, in_context double, alone double",
        column="ranks",
    )
    joined = scored.join(_rare_log_counts(encoded), "doc_id", "left").fillna(
        {"rare": 0.0}
    )
    return joined.selectExpr(
        "doc_id",
        "n_tokens",
        "in_context + rare AS log_likelihood",
        "exp(-try_divide(in_context + rare, n_tokens)) AS pseudo_perplexity",
        "exp(-try_divide(alone + rare, n_tokens)) AS unigram_perplexity",
    )


def _tokenize(texts: pa.Array) -> Words:
    return split_words(texts, NON_SPACE, marks_apart=True)


def _most_frequent_tokens(texts: DataFrame, limit: int) -> np.ndarray:
    """Return the hashes of the top `limit` tokens in descending order of frequency."""

    def count_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_into_blocks(batches, size=_COUNTING_BYTES):
            tokens = np.concatenate(
                [
                    _tokenize(block["text"]).hashes
                    for block in split_into_blocks([chunk])
                ]
            )
            tokens.sort()
            starts, counts = arrays.runs(tokens)
            yield pa.record_batch({"token": tokens[starts].view(np.int64), "n": counts})

    partial_counts = texts.select("text").mapInArrow(count_tokens, "token long, n long")
    totals = partial_counts.groupBy("token").agg(F.sum("n").alias("n"))
    top_tokens = totals.orderBy(desc("n"), "token").limit(limit).toArrow()
    return top_tokens["token"].to_numpy().astype(np.uint64)


def _encode_token_ranks(block: pa.RecordBatch, common: Broadcast, leaves: int) -> dict:
    """Encode tokens as frequency `ranks`, hashing `rare` tokens into the remaining ranks."""
    words = _tokenize(block["text"])
    num_common = len(common.value)
    ranks = common.value.get_indexer(words.hashes)
    rare_indices = np.flatnonzero(ranks < 0)
    ranks[rare_indices] = num_common + words.hashes[rare_indices] % (
        leaves - num_common
    )
    rare_counts = np.diff(np.searchsorted(rare_indices, words.bounds))
    return {
        "doc_id": block["doc_id"],
        "ranks": arrays.binary_array(ranks.astype(np.uint32), words.counts),
        "rare": arrays.list_array(
            words.hashes[rare_indices].view(np.int64), rare_counts
        ),
    }


def _count_ranks(batches: Iterable[pa.RecordBatch], leaves: int) -> np.ndarray:
    counts = np.zeros(leaves, np.int64)
    for block in split_into_blocks(batches, "ranks"):
        np.add.at(counts, arrays.from_binary(block["ranks"], np.uint32)[0], 1)
    return counts


def _rare_log_counts(encoded: DataFrame) -> DataFrame:
    """Sum the log corpus counts of each document's rare tokens.

    There are no hot keys: a rare token is never more frequent than any common token.
    """
    occurrences = encoded.select("doc_id", explode("rare").alias("token"))
    with_counts = occurrences.withColumn(
        "n", count("*").over(Window.partitionBy("token"))
    )
    return with_counts.groupBy("doc_id").agg(F.sum(log("n")).alias("rare"))


class _MaskedModel:
    """Model state excluding the network parameters, built from the per-rank `counts` and the
    number of `common` tokens."""

    def __init__(self, counts: np.ndarray, common: int, config: MaskedTrainingConfig):
        self.training = config
        self.total = max(counts.sum(), 1)
        self._common = common
        ranks = np.arange(len(counts))
        num_symbols = 2 * config.embedded_tokens + 1
        self._counts = counts.astype(np.float32)
        self._tree = TokenTree(np.bincount(self._leaves(ranks), counts))
        self.symbol_shares = (
            np.bincount(self._symbols(ranks), counts, num_symbols) / self.total
        )
        # The last symbol pads text boundaries and can fill the entire context window.
        self.symbol_shares[-1] = 1
        shape = config.reach, config.embedding, config.hidden
        self.network = WindowNetwork(num_symbols, config.levels, *shape)

    def examples(
        self,
        ranks: np.ndarray,
        counts: np.ndarray,
        masked_indices: np.ndarray,
        batch: int,
    ) -> Iterator[tuple[np.ndarray, TreePaths]]:
        """Yield batches of contexts and tree paths for masked tokens, padding between texts."""
        radius = self.training.reach
        padding_id = self.network.symbols - 1
        positions = np.arange(len(ranks)) + radius * (
            arrays.counts_to_segment_ids(counts) + 1
        )
        symbols = np.full(len(ranks) + radius * (len(counts) + 1), padding_id, np.int32)
        symbols[positions] = self._symbols(ranks)
        offsets = np.delete(np.arange(-radius, radius + 1), radius)
        # Gather all contexts up front so the texts do not compete with the network for CPU cache.
        centres = positions[masked_indices]
        leaves = self._leaves(ranks[masked_indices])
        contexts = np.stack([symbols[centres + offset] for offset in offsets], axis=1)
        if num_batches := -(-len(masked_indices) // batch):
            for inputs, targets in zip(
                *(np.array_split(rows, num_batches) for rows in (contexts, leaves))
            ):
                yield inputs, self._tree.paths(targets)

    def score(self, block: pa.RecordBatch, parameters: np.ndarray) -> dict:
        ranks, counts = arrays.from_binary(block["ranks"], np.uint32)
        batches = self.examples(
            ranks, counts, np.arange(len(ranks)), _SCORING_BATCH_SIZE
        )
        log_probs = [
            self.network.log_probabilities(parameters, *batch) for batch in batches
        ]
        log_counts = np.log(self._counts[ranks], dtype=np.float64)

        def sum_by_document(leaf_log_probs: np.ndarray) -> np.ndarray:
            # Divide by the leaf count for rare tokens; the numerator (token count) is applied later.
            terms = leaf_log_probs - log_counts * (ranks >= self._common)
            return np.bincount(
                arrays.counts_to_segment_ids(counts), terms, len(block)
            ).astype(np.float64)

        return {
            "doc_id": block["doc_id"],
            "n_tokens": counts,
            "in_context": sum_by_document(np.concatenate([[], *log_probs])),
            "alone": sum_by_document(log_counts - np.log(self.total)),
        }

    def _leaves(self, ranks: np.ndarray) -> np.ndarray:
        """Map ranks to leaves by Fibonacci hashing, so frequent tokens diverge near the root."""
        num_leaves = self.training.leaves
        return (
            ranks.astype(np.int64) * (int(0.618034 * num_leaves) | 1) & num_leaves - 1
        )

    def _symbols(self, ranks: np.ndarray) -> np.ndarray:
        num_embedded = self.training.embedded_tokens
        return np.minimum(ranks, num_embedded + ranks % num_embedded)


def _train(encoded: DataFrame, model: _MaskedModel, shared: Broadcast) -> np.ndarray:
    parameters = model.network.initial(model.training.seed)
    for phase in range(model.training.phases):
        train_partition = partial(
            _train_partition, shared=shared, start=parameters, number=phase
        )
        weighted_sums = sum_over_tasks(encoded, train_partition, len(parameters) + 1)
        if weighted_sums[-1]:
            parameters = (weighted_sums[:-1] / weighted_sums[-1]).astype(np.float32)
    return parameters


def _train_partition(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, start: np.ndarray, number: int
) -> np.ndarray:
    """Run training phase `number` on one partition.

    Returns the parameters weighted by the number of masked tokens, followed by that count.
    """
    model: _MaskedModel = shared.value
    config = model.training
    rng = np.random.default_rng([config.seed, number, TaskContext.get().partitionId()])
    # Average rather than sum the updates for a symbol that occurs many times in a batch.
    embedding_rates = config.embedding_rate / np.maximum(
        config.batch * model.symbol_shares, 1
    )
    decay, num_examples = 1 / (number + 1), 0
    optimizer = GradientDescent(
        model.network, start, decay * config.learning_rate, decay * embedding_rates
    )
    num_passes = min(ceil(config.least_examples / model.total), config.most_passes)
    for block in split_into_blocks(batches, "ranks"):
        ranks, counts = arrays.from_binary(block["ranks"], np.uint32)
        phase_indices = np.arange(number, len(ranks), config.phases)
        masked_indices = rng.permutation(np.tile(phase_indices, max(num_passes, 1)))
        for batch in model.examples(ranks, counts, masked_indices, config.batch):
            optimizer.step(*batch)
        num_examples += len(masked_indices)
    return np.append(optimizer.parameters.astype(np.float64), 1) * num_examples
