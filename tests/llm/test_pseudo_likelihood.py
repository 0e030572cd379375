import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    deduplicate_by_id,
    make_numbered_rows,
    generate_words,
)
from tests.support.datasets import rows_of
from touchline.llm import pseudo_likelihood as masked
from touchline.llm.pseudo_likelihood import MaskedTrainingConfig, pseudo_likelihood
from touchline.llm.window_network import TokenTree, WindowNetwork


def tokens(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+", (text or "").encode().lower()
    )


def test_probabilities_sum_to_one_and_gradient_matches_finite_differences():
    network = WindowNetwork(5, 2, reach=2, embedding=4, hidden=6)
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 3, 256)
    tree = TokenTree(counts)
    leaves = np.flatnonzero(counts)
    parameters = rng.normal(0, 0.5, len(network.initial(seed=0)))
    contexts = rng.integers(0, 5, (9, 4))
    paths = tree.paths(rng.choice(leaves, 9))
    paths_by_leaf = (tree.paths(np.full(9, leaf)) for leaf in leaves)
    log_probs = [
        network.log_probabilities(parameters, contexts, leaf_paths)
        for leaf_paths in paths_by_leaf
    ]
    assert np.exp(log_probs).sum(axis=0) == pytest.approx(np.ones(9))

    def loss(perturbed: np.ndarray) -> float:
        return -network.log_probabilities(perturbed, contexts, paths).sum()

    deltas = 1e-6 * np.eye(len(parameters))
    numerical_grad = [
        (loss(parameters + delta) - loss(parameters - delta)) / 2e-6 for delta in deltas
    ]
    (input_grad, layer_grad), embedding_grad = network.gradient(
        parameters, contexts, paths
    ), np.zeros((5, 4))
    np.add.at(embedding_grad, contexts, input_grad)
    assert np.append(embedding_grad, layer_grad) == pytest.approx(
        numerical_grad, abs=1e-5
    )


@pytest.mark.parametrize("size", [128, 300])
def test_batch_gradient_matches_per_example_gradients(size):
    network = WindowNetwork(5, 2, reach=2, embedding=4, hidden=6)
    rng = np.random.default_rng(1)
    tree = TokenTree(rng.integers(1, 4, 256))
    leaves = rng.integers(0, 256, size)
    parameters = rng.normal(0, 0.5, len(network.initial(seed=0)))
    contexts = rng.integers(0, 5, (size, 4))
    examples = [(contexts[[row]], tree.paths(leaves[[row]])) for row in range(size)]
    input_grads, layer_grads = zip(
        *(network.gradient(parameters, *example) for example in examples)
    )
    batch_input_grad, batch_layer_grad = network.gradient(
        parameters, contexts, tree.paths(leaves)
    )
    assert batch_input_grad == pytest.approx(np.concatenate(input_grads))
    assert batch_layer_grad == pytest.approx(sum(layer_grads))


def test_model_distinguishes_words_in_large_vocabulary(documents):
    # In this synthetic corpus, each word determines the next.
    rng = random.Random(0)
    cycle = rng.sample([f"w{i}" for i in range(2000)], 2000) * 2
    texts = (cycle[start : start + 200] for start in rng.choices(range(2000), k=600))
    scored_df = pseudo_likelihood(documents(make_numbered_rows(*texts)))
    assert np.median([row["pseudo_perplexity"] for row in rows_of(scored_df)]) < 1.5


def test_scores_match_per_token_full_softmax(documents, monkeypatch):
    original_train, captured = masked._train, []

    def spy_train(encoded, model, shared):
        captured.extend([model, original_train(encoded, model, shared)])
        return captured[-1]

    monkeypatch.setattr(masked, "_train", spy_train)
    texts = [generate_words(i, i % 9 + 1, vocabulary=40) for i in range(30)]
    config = MaskedTrainingConfig(common_tokens=0, embedded_tokens=4, levels=1)
    scored_rows = rows_of(
        pseudo_likelihood(documents(make_numbered_rows(*texts)), config).orderBy(
            "doc_id"
        )
    )
    (model, parameters), counts = captured, Counter(sum(texts, []))
    embeddings, hidden_weights, hidden_bias, output_weights = model.network._layers(
        parameters
    )
    ranks = masked._tokenize(pa.array([" ".join(counts)])).hashes % 16
    symbols, leaves = (
        dict(zip(counts, lookup(ranks))) for lookup in (model._symbols, model._leaves)
    )
    for words, row in zip(texts, scored_rows, strict=True):
        padded, log_likelihood = [8, 8, *map(symbols.get, words), 8, 8], 0.0
        for position, word in enumerate(words):
            context = np.concatenate(
                [embeddings[padded[position + offset]] for offset in (0, 1, 3, 4)]
            )
            logits = output_weights @ np.maximum(
                hidden_weights @ context + hidden_bias[:, 0], 0
            )
            weights = {
                token: count * math.exp(logits[leaves[token]])
                for token, count in counts.items()
            }
            log_likelihood += math.log(weights[word] / sum(weights.values()))
        assert row["log_likelihood"] == pytest.approx(log_likelihood, abs=1e-3)


def test_word_order_is_learned_and_shuffled_text_scores_worse(documents):
    # In this synthetic corpus, each word has only two possible successors.
    rng, texts = random.Random(3), []
    for _ in range(300):
        steps = np.cumsum([rng.choice([1, 7]) for _ in range(200)])
        texts.append([f"w{step % 30}" for step in steps])
    rows = make_numbered_rows(rng.sample(texts[0], 200), texts[0], *texts)
    scored_df = pseudo_likelihood(
        documents(rows), MaskedTrainingConfig(batch=64)
    ).orderBy("doc_id")
    shuffled, ordered, duplicate, *_ = rows_of(scored_df)
    assert shuffled["unigram_perplexity"] == pytest.approx(
        ordered["unigram_perplexity"]
    )
    assert ordered["log_likelihood"] == pytest.approx(duplicate["log_likelihood"])
    # With unidirectional context, two words would always be equally likely (perplexity 2).
    assert ordered["pseudo_perplexity"] < 1.9 and shuffled["pseudo_perplexity"] > 30


def test_unigram_perplexity_uses_exact_counts_even_for_rare_tokens(documents):
    rows = make_numbered_rows("the cat, the dog", "The dog!!") + EDGE_CASE_ROWS
    tokens_by_id = {
        doc_id: tokens(text) for doc_id, text in deduplicate_by_id(rows).items()
    }
    counts = Counter(
        token for doc_tokens in tokens_by_id.values() for token in doc_tokens
    )
    total = counts.total()
    scored_rows = rows_of(
        pseudo_likelihood(
            documents(rows), MaskedTrainingConfig(common_tokens=3, phases=1)
        )
    )
    assert sorted(row["doc_id"] for row in scored_rows) == sorted(tokens_by_id)
    for row in scored_rows:
        doc_tokens = tokens_by_id[row["doc_id"]]
        if not doc_tokens:
            assert list(row.values())[1:] == [0, 0.0, None, None]
            continue
        cross_entropy = sum(
            math.log(total / counts[token]) for token in doc_tokens
        ) / len(doc_tokens)
        assert row["unigram_perplexity"] == pytest.approx(math.exp(cross_entropy))
        assert (
            row["n_tokens"] == len(doc_tokens) and -math.inf < row["log_likelihood"] < 0
        )


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_scores_corpus_without_tokens(documents, rows):
    assert pseudo_likelihood(
        documents(rows), MaskedTrainingConfig(phases=1)
    ).count() == len(rows)
