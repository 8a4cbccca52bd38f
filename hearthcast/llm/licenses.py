"""Licence notice detection with a trained paragraph classifier.

A multinomial logistic regression on word unigrams and bigrams predicts each paragraph's licence
family, or ``none``. Probabilities are calibrated on held-out paragraphs by temperature scaling
(Guo et al., 2017). A notice is ``unknown`` if that is the most probable class, or if no family
reaches the probability threshold. A predicted family is confirmed only if the paragraph contains
most of one of that family's templates.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearthcast.llm import documents, license_texts
from hearthcast.llm.arrays import as_bytes, iter_chunks, offsets, mark_run_starts
from hearthcast.llm.license_texts import NO_LICENSE, UNKNOWN
from hearthcast.llm.optimise import minimise
from hearthcast.llm.words import BARE_WORD_PATTERN, Words

MAX_TRAINING_PARAGRAPHS = 20_000
BACKGROUND_DOCUMENTS = 200

_L2_PENALTY = 0.05
_HOLDOUT_INTERVAL = 5
_MIN_PARAGRAPHS_PER_FEATURE = 5
_PREFILTER_SIZE = 1 << 20
_BACKGROUND_LINES = 3
# A line in this length range that ends mid-sentence is probably hard-wrapped.
_WRAPPED_LINE_BYTES = range(40, 121)
_SENTENCE_ENDS = (b".", b"!", b"?")
# Matches corpus lines that might be notices, and so are unsafe to use as negative examples.
_LICENSE_KEYWORD_PATTERN = r"(?i)licen[cs]|copyright|rights|rechte|droits|derechos|public domain|permi|redistribut|\bcc\b|gpl|©"

_NOTICE_TYPE = pa.struct(
    {
        "line": pa.int32(),
        "family": pa.string(),
        "probability": pa.float64(),
        "similarity": pa.float64(),
        "confirmed": pa.bool_(),
    }
)


def _hash_ngrams(paragraphs: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the paragraph indices and hashes, first of the unigrams and then of the bigrams."""
    words = Words(paragraphs, BARE_WORD_PATTERN, lower=True)
    bigram_starts, bigram_hashes = words.ngrams(2)
    return [
        (words.text_of, words.hashes),
        (words.text_of[bigram_starts], bigram_hashes),
    ]


class _SparseFeatures(NamedTuple):
    """A sparse binary feature matrix with one row per paragraph."""

    row: np.ndarray
    column: np.ndarray
    n_rows: int

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the logits for each class and row. The last weight of each class is its intercept."""
        return np.array(
            [
                np.bincount(self.row, class_weights[self.column], self.n_rows)
                + class_weights[-1]
                for class_weights in weights
            ]
        )


def _features(paragraphs: list[bytes], vocabulary: np.ndarray) -> _SparseFeatures:
    prefilter = np.zeros(_PREFILTER_SIZE, bool)
    prefilter[vocabulary.view(np.int64) & _PREFILTER_SIZE - 1] = True
    packed_indices = []
    for row, hashes in _hash_ngrams(paragraphs):
        candidates = np.flatnonzero(
            prefilter[hashes.view(np.int64) & _PREFILTER_SIZE - 1]
        )
        column = np.searchsorted(vocabulary[:-1], hashes[candidates])
        packed_indices.append(
            (row[candidates] << 32 | column)[vocabulary[column] == hashes[candidates]]
        )
    entries = np.sort(np.concatenate(packed_indices))
    entries = entries[mark_run_starts(entries)]
    return _SparseFeatures(entries >> 32, entries & 0xFFFFFFFF, len(paragraphs))


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def _ngram_hash_set(text: bytes) -> frozenset[int]:
    return frozenset(
        value for _, hashes in _hash_ngrams([text]) for value in hashes.tolist()
    )


@dataclass(frozen=True)
class LicenseClassifier:
    """A fitted licence classifier with its confirmation templates and thresholds.

    Attributes:
        vocabulary: the sorted hashes of the n-grams used as features.
        weights: a row for each of the ``classes``, already divided by the calibrated temperature.
        templates: the n-gram hashes of each family's templates.
        min_probability: a notice whose family has a lower probability is labelled ``unknown``.
        min_similarity: the fraction of a template's n-grams required to confirm a family.
    """

    classes: list[str]
    vocabulary: np.ndarray
    weights: np.ndarray
    templates: dict[str, list[frozenset[int]]]
    min_probability: float = 0.6
    min_similarity: float = 0.7

    def probabilities(self, paragraphs: list[bytes]) -> np.ndarray:
        """Predict probabilities, with one row per class and one column per paragraph."""
        return np.exp(
            _log_softmax(_features(paragraphs, self.vocabulary).times(self.weights))
        )

    def findings(self, paragraphs: list[bytes]) -> Iterator[tuple[int, dict]]:
        """Yield ``(index, finding)`` for each paragraph whose probability of being a notice exceeds 0.5."""
        probabilities = self.probabilities(paragraphs)
        no_license_index = self.classes.index(NO_LICENSE)
        for index in np.flatnonzero(probabilities[no_license_index] < 0.5).tolist():
            class_probs, ngrams = probabilities[:, index].tolist(), _ngram_hash_set(
                paragraphs[index]
            )
            probability, family = max(
                pair for pair in zip(class_probs, self.classes) if pair[1] != NO_LICENSE
            )
            if probability < self.min_probability:
                probability, family = 1 - class_probs[no_license_index], UNKNOWN
            similarity = max(
                (
                    len(template & ngrams) / len(template)
                    for template in self.templates.get(family, ())
                ),
                default=0,
            )
            finding = {
                "family": family,
                "probability": probability,
                "similarity": similarity,
            }
            if ngrams:
                yield index, finding | {"confirmed": similarity >= self.min_similarity}


def _fit_weights(
    features: _SparseFeatures, labels: np.ndarray, shape: tuple[int, int]
) -> np.ndarray:
    one_hot = np.arange(shape[0])[:, None] == labels

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = _log_softmax(features.times(weights.reshape(shape)))
        errors = np.exp(log_probs) - one_hot
        gradient = np.array(
            [
                np.bincount(features.column, class_errors[features.row], shape[1])
                for class_errors in errors
            ]
        )
        gradient[:, -1] = errors.sum(axis=1)
        return -log_probs[one_hot].sum(), gradient.ravel()

    return minimise(objective, shape[0] * shape[1], _L2_PENALTY).reshape(shape)


def _calibrate(
    classifier: LicenseClassifier, paragraphs: list[bytes], labels: np.ndarray
) -> LicenseClassifier:
    """Apply temperature scaling on held-out data, with Platt-style label smoothing to avoid overconfidence."""
    logits = _features(paragraphs, classifier.vocabulary).times(classifier.weights)
    smoothing = 1 / (len(labels) + 2)
    targets = (np.arange(len(logits))[:, None] == labels) * (
        1 - smoothing
    ) + smoothing / len(logits)
    temperature = min(
        np.geomspace(0.25, 8, 41),
        key=lambda value: -(targets * _log_softmax(logits / value)).sum(),
    )
    return replace(classifier, weights=classifier.weights / temperature)


def train_classifier(
    labelled: DataFrame,
    templates: Mapping[str, Sequence[str]] | None = None,
    max_paragraphs: int = MAX_TRAINING_PARAGRAPHS,
) -> LicenseClassifier:
    """Fit and calibrate a classifier on paragraphs (``text``, ``family``), which must include family ``none``.

    At most ``max_paragraphs`` are used, sampled by a hash of their text. Rows with a null are dropped.
    About a fifth of the distinct texts are held out for calibration.
    """
    sample_df = documents.bounded_sample(
        labelled.select("text", "family").dropna(), max_paragraphs
    )
    sample = sample_df.withColumn("draw", F.xxhash64("text")).toArrow()
    classes, labels = np.unique(sample["family"].to_pylist(), return_inverse=True)
    held_out = sample["draw"].to_numpy() % _HOLDOUT_INTERVAL == 0
    if (
        NO_LICENSE not in classes.tolist()
        or len(classes) < 2
        or held_out.all()
        or not held_out.any()
    ):
        raise ValueError(
            f"need more paragraphs, of family {NO_LICENSE!r} and of at least one other"
        )
    training, calibration = (
        as_bytes(sample["text"].filter(mask)) for mask in (~held_out, held_out)
    )

    # Build the vocabulary from notices only, so other corpus words add no cost and cannot affect predictions.
    notices = [
        text
        for text, label in zip(training, labels[~held_out])
        if classes[label] != NO_LICENSE
    ]
    hashes, counts = np.unique(
        np.concatenate([hashes for _, hashes in _hash_ngrams(notices)]),
        return_counts=True,
    )
    vocabulary = hashes[counts >= _MIN_PARAGRAPHS_PER_FEATURE]
    weights = _fit_weights(
        _features(training, vocabulary),
        labels[~held_out],
        (len(classes), len(vocabulary) + 1),
    )
    template_ngrams = {
        family: [ngrams for text in texts if (ngrams := _ngram_hash_set(text.encode()))]
        for family, texts in (
            license_texts.templates() if templates is None else templates
        ).items()
    }
    classifier = LicenseClassifier(
        classes.tolist(), vocabulary, weights, template_ngrams
    )
    return _calibrate(classifier, calibration, labels[held_out])


def train_default_classifier(
    docs: DataFrame, background_documents: int = BACKGROUND_DOCUMENTS
) -> LicenseClassifier:
    """Train a classifier for the common licence families on standard notices and corpus prose.

    The prose is a few lines from each of at most ``background_documents`` documents, sampled by hash.
    """
    sample_df = documents.bounded_sample(
        docs.select(documents.text()), background_documents
    )
    lines = F.filter(
        F.split("text", "\n"),
        lambda line: F.length(line).between(1, 1_000)
        & ~line.rlike(_LICENSE_KEYWORD_PATTERN),
    )
    background = (
        sample_df.select(F.explode(F.slice(lines, 1, _BACKGROUND_LINES)))
        .toArrow()[0]
        .to_pylist()
    )
    texts, families = zip(
        *license_texts.generate_training_paragraphs(sorted(background))
    )
    return train_classifier(
        docs.sparkSession.createDataFrame(pa.table({"text": texts, "family": families}))
    )


def _find_wrapped_paragraphs(
    lines: list[bytes], doc_offsets: np.ndarray
) -> list[range]:
    """Return the line ranges of hard-wrapped paragraphs. Ranges never cross document boundaries."""
    is_paragraph_end = np.array(
        [
            len(line) not in _WRAPPED_LINE_BYTES
            or line.rstrip().endswith(_SENTENCE_ENDS)
            for line in lines
        ]
    )
    is_paragraph_end[doc_offsets[1:] - 1] = True
    return [
        range(start, end)
        for start, end in pairwise([0, *np.flatnonzero(is_paragraph_end) + 1])
        if end - start > 1
    ]


def _find_notices(
    lines: list[bytes], doc_offsets: np.ndarray, classifier: LicenseClassifier
) -> list[tuple[int, dict]]:
    """Return the first line index and the finding for each notice, sorted by line."""
    notices = dict(classifier.findings(lines))
    wrapped_spans = _find_wrapped_paragraphs(lines, doc_offsets)
    for index, finding in classifier.findings(
        [b" ".join(lines[span.start : span.stop]) for span in wrapped_spans]
    ):
        notice_lines = [line for line in wrapped_spans[index] if line in notices]
        has_multiple_families = (
            len(
                {
                    notices[line]["family"]
                    for line in notice_lines
                    if notices[line]["confirmed"]
                }
            )
            > 1
        )
        if finding["confirmed"] and not has_multiple_families:
            for line in notice_lines:
                del notices[line]
            notices[wrapped_spans[index].start] = finding
    return sorted(notices.items())


def scan_licenses(docs: DataFrame, classifier: LicenseClassifier) -> DataFrame:
    """Classify every paragraph of each row's full text, without a shuffle.

    Each line is treated as a paragraph. Hard-wrapped lines, as in a source file header, are also joined
    and classified together. If the joined text confirms a family, they are reported as one notice,
    unless the individual lines confirm multiple families.

    Null text is treated as empty. Duplicate rows are preserved, ids may be null, and other columns are ignored.

    Returns:
        ``doc_id``; ``license``, the most probable confirmed family (the last by name on a tie), else
        ``unknown`` if there is any notice, else ``none``; all confirmed ``families``; and the ``findings``:
        each notice's zero-based first ``line``, ``family``, ``probability``, template ``similarity`` and ``confirmed``.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            lines_by_doc = [text.split(b"\n") for text in as_bytes(chunk["text"])]
            doc_offsets = offsets([len(lines) for lines in lines_by_doc])
            findings_by_doc = [[] for _ in lines_by_doc]
            for line_index, finding in _find_notices(
                [line for lines in lines_by_doc for line in lines],
                doc_offsets,
                classifier,
            ):
                doc_index = np.searchsorted(doc_offsets, line_index, side="right") - 1
                findings_by_doc[doc_index].append(
                    {"line": line_index - doc_offsets[doc_index]} | finding
                )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "findings": pa.array(findings_by_doc, pa.list_(_NOTICE_TYPE)),
                }
            )

    finding_schema = "line: int, family: string, probability: double, similarity: double, confirmed: boolean"
    documents.use_small_batches(docs.sparkSession)
    texts = docs.select(documents.doc_id(), documents.text())
    rows = texts.mapInArrow(
        scan_batches, f"doc_id bigint, findings array<struct<{finding_schema}>>"
    )
    confirmed = F.filter("findings", lambda finding: finding["confirmed"])
    scored_families = F.transform(
        confirmed,
        lambda finding: F.struct(
            finding["probability"], finding["family"].alias("name")
        ),
    )
    fallback_label = F.when(F.size("findings") > 0, UNKNOWN).otherwise(NO_LICENSE)
    return rows.select(
        "doc_id",
        F.coalesce(F.array_max(scored_families)["name"], fallback_label).alias(
            "license"
        ),
        F.array_sort(F.array_distinct(confirmed["family"])).alias("families"),
        "findings",
    )
