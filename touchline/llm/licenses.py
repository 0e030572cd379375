"""Detect licence names and notices using a word-level suffix automaton.

Each text is streamed through the automaton once, giving the longest template match that ends at
each word. Long matches are chained when they appear in order in both the text and a template, so
a notice is still detected when names are filled in or words are changed.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.llm import arrays
from touchline.llm.automaton import ROOT, SuffixAutomaton
from touchline.llm.corpus import document_texts, map_blocks, share
from touchline.llm.license_texts import NOTICES, PHRASES
from touchline.llm.words import ALPHANUMERIC, split_words

_FINDING_TYPE = pa.struct(
    {
        "label": pa.string(),
        "is_phrase": pa.bool_(),
        "start_word": pa.int64(),
        "end_word": pa.int64(),
        "coverage": pa.float64(),
    }
)
_SCAN_RESULT_SCHEMA = (
    "doc_id long, n_words long, findings array<struct<"
    "label: string, is_phrase: boolean, start_word: long, end_word: long, coverage: double>>"
)


@dataclass(frozen=True)
class ChainingConfig:
    """Matches of at least `min_match` words are chained across gaps of up to `max_gap` words. A
    chain is reported as a finding if it covers at least `min_coverage` of its template.
    """

    min_match: int = 5
    max_gap: int = 30
    min_coverage: float = 0.5


def scan_licenses(
    documents: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    notices: Mapping[str, str] = NOTICES,
    chaining: ChainingConfig = ChainingConfig(),
) -> DataFrame:
    """Return each document's `n_words` and its licence `findings`, ordered by position.

    `phrases` and `notices` map template text to a label. Every complete occurrence of a phrase is
    a finding; a notice may match partially. A finding has `label`, `is_phrase`, `start_word`,
    `end_word` (exclusive) and the `coverage` of its template. Words are runs of ASCII letters,
    digits and non-ASCII characters. Null or empty text has no words and no findings. Ties between
    notices covering the same span are broken by earliest end, then by order in `notices`.

    Texts are not truncated. Rows with a null id are dropped, duplicate ids keep their maximum
    text, other columns are ignored, and empty input returns an empty result.
    """
    scanner = share(documents.sparkSession, _LicenseScanner(phrases, notices, chaining))
    return map_blocks(
        document_texts(documents),
        lambda block: scanner.value.scan(block),
        _SCAN_RESULT_SCHEMA,
    )


class _Chain(NamedTuple):
    start: int
    end: int
    template: int
    template_end: int
    covered: int


class _LicenseScanner:
    def __init__(
        self,
        phrases: Mapping[str, str],
        notices: Mapping[str, str],
        chaining: ChainingConfig,
    ):
        words = split_words(pa.array([*phrases, *notices], pa.string()), ALPHANUMERIC)
        tokens, self._vocabulary = pd.factorize(words.hashes)
        templates = [part.tolist() for part in np.split(tokens, words.bounds[1:-1])]
        self._automaton = SuffixAutomaton(templates)
        self._labels = [*phrases.values(), *notices.values()]
        self._sizes = words.counts.tolist()
        self._phrase_count = len(phrases)
        self._pairs = arrays.distinct(tokens[:-1] << 32 | tokens[1:])
        self._lone_tokens = [
            template[0] for template in templates if len(template) == 1
        ]
        self._chaining = chaining

    def scan(self, block: pa.RecordBatch) -> dict:
        words = split_words(block["text"], ALPHANUMERIC)
        tokens = pd.Index(self._vocabulary).get_indexer(words.hashes)
        positions = self._places_worth_visiting(tokens)
        findings = [
            (
                self._findings((indices - doc_start).tolist(), tokens[indices].tolist())
                if len(indices)
                else []
            )
            for indices, doc_start in zip(
                np.split(positions, np.searchsorted(positions, words.bounds[1:-1])),
                words.bounds,
            )
        ]
        findings_array = pa.array(findings, pa.list_(_FINDING_TYPE))
        return {
            "doc_id": block["doc_id"],
            "n_words": words.counts,
            "findings": findings_array,
        }

    def _places_worth_visiting(self, tokens: np.ndarray) -> np.ndarray:
        """Return the positions of tokens that form a template bigram or a one-word template."""
        bigram_starts = np.flatnonzero((tokens[:-1] >= 0) & (tokens[1:] >= 0))
        bigram_starts = bigram_starts[
            np.isin(
                tokens[bigram_starts] << 32 | tokens[bigram_starts + 1], self._pairs
            )
        ]
        unigram_positions = np.flatnonzero(np.isin(tokens, self._lone_tokens))
        return arrays.distinct(
            np.concatenate([bigram_starts, bigram_starts + 1, unigram_positions])
        )

    def _findings(self, positions: list[int], tokens: list[int]) -> list[tuple]:
        statistics = list(self._matching_statistics(positions, tokens))
        exact_matches = [
            _Chain(end - size, end, template, size, size)
            for end, state, length in statistics
            for template in self._automaton.whole[state]
            if length >= (size := self._sizes[template])
        ]
        best_chains = self._winners(self._chains(statistics))
        return [
            self._describe(chain) for chain in sorted({*exact_matches, *best_chains})
        ]

    def _matching_statistics(
        self, positions: list[int], tokens: list[int]
    ) -> Iterator[tuple]:
        """Yield (exclusive end, state, length) for the longest match ending at each word."""
        state, length, end = ROOT, 0, 0
        for position, token in zip(positions, tokens):
            if position != end:
                state, length = ROOT, 0
            state, length = self._automaton.step(state, length, token)
            end = position + 1
            yield end, state, length

    def _chains(self, statistics: list[tuple]) -> Iterator[_Chain]:
        """Yield the best chain ending at each maximal notice match of `min_match` words or more."""
        active_chains: list[_Chain] = []
        for (end, state, length), next_stats in zip(
            statistics, [*statistics[1:], (0, ROOT, 0)]
        ):
            if length < self._chaining.min_match or next_stats[2] > length:
                continue
            active_chains = [
                prev
                for prev in active_chains
                if end - length - prev.end <= self._chaining.max_gap
            ]
            chains = [
                self._best_chain(
                    _Chain(end - length, end, template, template_end, length),
                    active_chains,
                )
                for template, template_end in self._automaton.ends[state]
                if template >= self._phrase_count
            ]
            active_chains += chains
            yield from chains

    def _best_chain(self, match: _Chain, active_chains: list[_Chain]) -> _Chain:
        best = match
        for prev in active_chains:
            advance = match.template_end - prev.template_end
            within_gap = 0 < advance <= match.covered + self._chaining.max_gap
            covered = prev.covered + min(match.covered, advance, match.end - prev.end)
            if (
                prev.template == match.template
                and within_gap
                and covered > best.covered
            ):
                best = match._replace(start=prev.start, covered=covered)
        return best

    def _winners(self, chains: Iterator[_Chain]) -> Iterator[_Chain]:
        """Yield only the best chain for each span, since related notices share most of their words."""
        covered_positions: set[int] = set()
        for chain in sorted(chains, key=self._coverage, reverse=True):
            if self._coverage(chain) < self._chaining.min_coverage:
                return
            span = range(chain.start, chain.end)
            if 2 * len(covered_positions.intersection(span)) <= len(span):
                covered_positions.update(span)
                yield chain

    def _coverage(self, chain: _Chain) -> float:
        return chain.covered / self._sizes[chain.template]

    def _describe(self, chain: _Chain) -> tuple:
        label = self._labels[chain.template]
        is_phrase = chain.template < self._phrase_count
        return label, is_phrase, chain.start, chain.end, self._coverage(chain)
