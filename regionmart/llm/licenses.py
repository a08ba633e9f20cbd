"""Detect licence notices anywhere in a text, using MinHash LSH retrieval and a containment check.

Texts are scanned in sliding windows with 50% overlap, and templates are split into fragments of half
a window, so each fragment of a quoted template falls entirely within some window. This gives a lower
bound on their Jaccard similarity, which is used to choose the widest bands that still meet the target
collision probability for each fragment. Only the templates are broadcast, and nothing is shuffled.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema

from regionmart.llm.arrays import HashSet, find, mix_bits
from regionmart.llm.frames import Batches, once_per_worker, valid_utf8_text
from regionmart.llm.license_templates import TEMPLATES
from regionmart.llm.texts import CACHED_BYTES, PolynomialHasher, Words, rebatch_by_bytes
from regionmart.operators.columns import to_nullable_schema

SHINGLE_WORDS = 3
FRAGMENT_SHINGLES = 8
WINDOW_SHINGLES = 2 * FRAGMENT_SHINGLES
NUM_HASHES = 192
# Maximum length of a matched span relative to its template, to allow for inserted names and dates.
MAX_SPAN_RATIO = 2

SCAN_RESULT_SCHEMA = (
    "doc_id bigint, licenses array<string>, "
    "matches array<struct<license string, containment double, start bigint, end bigint>>"
)

_WINDOWS_PER_BATCH = 2048


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    containment: float = 0.8,
    recall: float = 0.9999,
) -> DataFrame:
    """Return one row per input row: `doc_id`, the sorted `licenses` detected, and their `matches`.

    A template matches when a single span of the text contains at least a `containment` fraction of
    its three-word shingles. Each match reports that fraction and the template's best span as word
    offsets `start:end`, with ties going to the first span. A licence is omitted from `licenses` if
    its match overlaps a better one, such as another version of the same licence. A match whose
    shingles are in template order is retrieved with probability at least `recall`.

    Null, empty and unlicensed texts get empty lists. Ids may be null or duplicated, other columns
    are ignored, and empty input gives empty output.
    """
    named_templates = [
        (name, text) for name, texts in templates.items() for text in texts
    ]
    TemplateIndex(
        named_templates, containment, recall
    )  # Fail fast on invalid settings, before tasks run.
    get_index = once_per_worker(
        docs.sparkSession, TemplateIndex, named_templates, containment, recall
    )
    schema = to_arrow_schema(to_nullable_schema(SCAN_RESULT_SCHEMA))

    def scan_batches(batches: Batches) -> Batches:
        hasher = PolynomialHasher()
        for batch in rebatch_by_bytes(batches, CACHED_BYTES):
            matches = get_index().matches(
                *Words(batch["text"], hasher).shingles(SHINGLE_WORDS)
            )
            licenses = list(map(_select_best_licenses, matches))
            yield pa.record_batch([batch["doc_id"], licenses, matches], schema=schema)

    return docs.select(col("doc_id").cast("bigint"), valid_utf8_text()).mapInArrow(
        scan_batches, SCAN_RESULT_SCHEMA
    )


def max_rows_per_band(fragment_size: int, containment: float, recall: float) -> int:
    """Return the most hashes per band that meet `recall` for a fragment of `fragment_size` shingles."""
    min_overlap = math.ceil(containment * fragment_size - 1e-9)
    similarity = min_overlap / (WINDOW_SHINGLES + fragment_size - min_overlap)
    for rows_per_band in range(FRAGMENT_SHINGLES, 0, -1):
        if (
            1 - (1 - similarity**rows_per_band) ** (NUM_HASHES // rows_per_band)
            >= recall
        ):
            return rows_per_band
    raise ValueError(
        f"{NUM_HASHES} hashes can't reach a recall of {recall} at this containment."
    )


class Match(NamedTuple):
    license: str
    containment: float
    start: int
    end: int


class TemplateIndex:
    """An LSH index holding each template's shingles and the band keys of its fragments."""

    def __init__(
        self,
        named_templates: Sequence[tuple[str, str]],
        containment: float,
        recall: float,
    ):
        self._names = [name for name, _ in named_templates]
        self._containment = containment
        self._multipliers = mix_bits(np.arange(1, NUM_HASHES + 1, dtype=np.uint64)) | 1

        words = Words(
            pa.array([text for _, text in named_templates], pa.string()),
            PolynomialHasher(),
        )
        if (np.diff(words.offsets) < SHINGLE_WORDS).any():
            raise ValueError(f"A template needs at least {SHINGLE_WORDS} words.")
        shingles, offsets = words.shingles(SHINGLE_WORDS)
        self._lengths = np.diff(offsets)
        self._any_shingle = HashSet(shingles)

        self._shingles, self._band_rows = [], set()
        self._templates_of_key: dict[int, set[int]] = {}
        for template_idx, (start, end) in enumerate(zip(offsets, offsets[1:])):
            template = shingles[start:end]
            self._shingles.append(np.unique(template))
            for fragment in map(
                np.unique,
                np.array_split(template, math.ceil(len(template) / FRAGMENT_SHINGLES)),
            ):
                rows_per_band = max_rows_per_band(len(fragment), containment, recall)
                self._band_rows.add(rows_per_band)
                for key in _band_keys(self._minhashes(fragment[None]), rows_per_band)[
                    0
                ].tolist():
                    self._templates_of_key.setdefault(key, set()).add(template_idx)
        self._keys = HashSet(np.fromiter(self._templates_of_key, np.uint64))

    def matches(self, shingles: np.ndarray, offsets: np.ndarray) -> list[list[Match]]:
        """Return the verified matches for each text."""
        matches_by_text: list[list[Match]] = [[] for _ in offsets[1:]]
        # Only windows containing a template shingle can collide, so the rest are not hashed.
        hit_positions, _ = self._any_shingle.find(shingles)
        hit_offsets = np.searchsorted(hit_positions, offsets)
        for text_idx, template_idx in sorted(
            set(self._retrieved(shingles, offsets, hit_positions))
        ):
            positions = hit_positions[hit_offsets[text_idx] : hit_offsets[text_idx + 1]]
            if match := self._verified(
                template_idx, positions - offsets[text_idx], shingles[positions]
            ):
                matches_by_text[text_idx].append(match)
        return matches_by_text

    def _minhashes(self, windows: np.ndarray) -> np.ndarray:
        return (windows[:, :, None] * self._multipliers).min(axis=1)

    def _retrieved(
        self, shingles: np.ndarray, offsets: np.ndarray, positions: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield (text, template) index pairs that share a band key in a window covering `positions`."""
        text_starts = offsets[np.searchsorted(offsets, positions, "right") - 1]
        aligned_starts = positions - (positions - text_starts) % FRAGMENT_SHINGLES
        window_starts = np.union1d(
            aligned_starts, np.maximum(aligned_starts - FRAGMENT_SHINGLES, text_starts)
        )
        for batch_start in range(0, len(window_starts), _WINDOWS_PER_BATCH):
            starts = window_starts[batch_start : batch_start + _WINDOWS_PER_BATCH]
            text_indices = np.searchsorted(offsets, starts, "right") - 1
            window_positions = np.minimum(
                starts[:, None] + np.arange(WINDOW_SHINGLES),
                offsets[text_indices + 1, None] - 1,
            )
            minhashes = self._minhashes(shingles[window_positions])
            keys = np.hstack(
                [
                    _band_keys(minhashes, rows_per_band)
                    for rows_per_band in self._band_rows
                ]
            )
            hits, key_indices = self._keys.find(keys.ravel())
            collisions = (
                text_indices[hits // keys.shape[1]].tolist(),
                self._keys.hashes[key_indices].tolist(),
            )
            for text_idx, key in set(zip(*collisions)):
                yield from (
                    (text_idx, template_idx)
                    for template_idx in self._templates_of_key[key]
                )

    def _verified(
        self, template_idx: int, positions: np.ndarray, shingles: np.ndarray
    ) -> Match | None:
        """Return the span with the highest containment, or None if it is below the threshold."""
        template_shingles = self._shingles[template_idx]
        hits, shingle_ids = find(template_shingles, shingles)
        positions = positions[hits].tolist()
        shingle_ids = shingle_ids.tolist()
        span_counts: Counter[int] = Counter()
        max_span = MAX_SPAN_RATIO * self._lengths[template_idx]
        best_overlap = left = start = end = 0
        for position, shingle_id in zip(positions, shingle_ids):
            span_counts[shingle_id] += 1
            while (
                position - positions[left] >= max_span
                or span_counts[shingle_ids[left]] > 1
            ):
                span_counts[shingle_ids[left]] -= 1
                if not span_counts[shingle_ids[left]]:
                    del span_counts[shingle_ids[left]]
                left += 1
            if len(span_counts) > best_overlap:
                best_overlap = len(span_counts)
                start = positions[left]
                end = position + SHINGLE_WORDS
            if best_overlap == len(template_shingles):
                break
        best_match = Match(
            self._names[template_idx], best_overlap / len(template_shingles), start, end
        )
        return best_match if best_match.containment >= self._containment else None


def _band_keys(minhashes: np.ndarray, rows_per_band: int) -> np.ndarray:
    bands = minhashes[:, : NUM_HASHES // rows_per_band * rows_per_band].reshape(
        len(minhashes), -1, rows_per_band
    )
    return mix_bits(mix_bits(bands).sum(axis=2))


def _select_best_licenses(matches: list[Match]) -> list[str]:
    def score(match: Match) -> tuple[float, int]:
        return match.containment, match.end - match.start

    def overlaps_better_match(match: Match) -> bool:
        overlapping = (
            m for m in matches if m.start < match.end and match.start < m.end
        )
        return any(
            score(m) > score(match) and m.license != match.license for m in overlapping
        )

    return sorted(
        {match.license for match in matches if not overlaps_better_match(match)}
    )
