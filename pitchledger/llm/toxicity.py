"""Toxicity classification using an SVM with a subsequence string kernel and the Nystroem approximation.

A sentence is scored by its most toxic word or word pair, which makes this a multiple-instance SVM (Andrews,
Tsochantaridis and Hofmann, 2003): every instance in a clean sentence must be classified as clean, and at least one word
or pair in a toxic sentence, its witness, as toxic.

The word kernel is the short-subsequence kernel plus the product of both words' ``containment_scores`` for each
statistically significant insult. The model relies on containment for insults that do not occur in clean words, so it
detects them even when interleaved with other letters or embedded in a longer word. The pair kernel is the product of
the word kernels, decayed for an intervening word (Cancedda et al., "Word-sequence kernels", 2003), so individually
harmless words can be toxic in combination.

Logistic calibration maps two margins per text to a score: the maximum word margin and the mean of the top 1% of word
margins. The training labels therefore determine whether a single insult makes a long text toxic.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from pitchledger.llm.frames import (
    sample_by_label,
    sample_by_label_table,
    make_text_udf,
    with_fields,
)
from pitchledger.llm.string_kernel import (
    DECAY,
    KernelSum,
    containment_scores,
    kernel_matrix,
)
from pitchledger.llm.toxic_readings import WordVariants, extract_word_variants
from pitchledger.llm.words import (
    lengths_to_offsets,
    concat_ranges,
    hash_shingles,
    split_words,
    is_run_start,
    sums,
)

_SCORING_BATCH_BYTES = 4 << 20
_PAIR_BATCH_SIZE = 1 << 14
# Under this prior, a text scores 0.95 if its maximum word margin is +1 (toxic) and 0.05 if it is -1 (clean).
_CALIBRATION_PRIOR = (3.0, 0.0, 0.0)
_MINING_PASSES = 6
# If both feature types separate the labels, containment outweighs short subsequences by the square of this factor.
_CONTAINMENT_SCALE = 3.0
# Margins are quantized to this step before comparison, so floating-point error cannot break a tie.
_MARGIN_STEP = 1e-5

_Machine = TypeVar("_Machine")


class WordClassifier(NamedTuple):
    """Word-level SVM. The margin is a weighted sum of ``landmarks`` kernels and ``insults`` containment, minus 1."""

    landmarks: pa.Array = pa.array([], pa.large_binary())
    coefficients: np.ndarray = np.empty(0)
    insults: Sequence[bytes] = ()
    insult_weights: Sequence[float] = ()

    def scorer(self) -> Callable[[pa.Array], np.ndarray]:
        """Return a function that maps words to their raw scores (margin plus 1)."""
        kernel_sum = KernelSum(self.landmarks, self.coefficients)

        def score_words(strings: pa.Array) -> np.ndarray:
            scores = kernel_sum(strings)
            for (rows, containment), weight in zip(
                containment_scores(strings, self.insults), self.insult_weights
            ):
                scores[rows] += weight * containment
            return scores

        return score_words


class PhraseClassifier(NamedTuple):
    """Word-pair SVM. The margin is a weighted kernel sum over the landmark pairs (``firsts``, ``seconds``), minus 1."""

    firsts: pa.Array
    seconds: pa.Array
    coefficients: np.ndarray

    def values(
        self, strings: pa.Array, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the raw scores (margin plus 1) of word pairs given as indices into ``strings``."""
        left_kernel, right_kernel = np.hsplit(
            kernel_matrix(strings, pa.concat_arrays([self.firsts, self.seconds])), 2
        )
        batches = np.array_split(
            np.arange(len(left)), len(left) // _PAIR_BATCH_SIZE + 1
        )
        return np.concatenate(
            [
                (left_kernel[left[batch]] * right_kernel[right[batch]])
                @ self.coefficients
                for batch in batches
            ]
        )


class ToxicityModel(NamedTuple):
    """Calibrated classifiers. ``curve`` holds the logistic weights for a text's two margins, then the intercept."""

    words: WordClassifier = WordClassifier()
    phrases: PhraseClassifier | None = None
    curve: Sequence[float] = _CALIBRATION_PRIOR


class _Support(NamedTuple):
    """Counts per word or pair: toxic sentences in which it is a witness, and clean sentences that contain it.

    With so many terms, some look toxic by chance. ``is_proven`` marks those whose text counts remain significant
    after correcting for multiple comparisons.
    """

    in_toxic: np.ndarray
    in_clean: np.ndarray
    is_proven: np.ndarray


def train_toxicity(
    examples: DataFrame,
    sample_bytes: int = 6 << 20,
    landmarks: int = 384,
    cost: float = 30.0,
    labels: DataFrame | None = None,
) -> ToxicityModel:
    """Train a model on the sentences of ``(text, toxic)`` rows, sampling at most ``sample_bytes`` per label.

    A row may be one sentence or a whole document. All sentences in a clean row are treated as clean. In a toxic row,
    sentences containing the most discriminative words or pairs are treated as toxic, and the rest are unused. Null
    labels are ignored. If no word occurs in at least two toxic rows, the model classifies nothing as toxic. ``cost``
    is the SVM penalty parameter, which trades off training error against margin width.

    Pass a separate ``(doc_id, toxic)`` table as ``labels`` instead of joining it first, to avoid shuffling the texts.
    """
    toxic = col("toxic").cast("boolean")
    sampling_args = ("toxic", sample_bytes, 2 * sample_bytes)
    if labels is None:
        sample = sample_by_label(examples.select("text", toxic), *sampling_args)
    else:
        sample = sample_by_label_table(
            examples, labels.select("doc_id", toxic), *sampling_args
        )
    return fit_sentences(sample.get(True, []), sample.get(False, []), landmarks, cost)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = 0.3
) -> DataFrame:
    """Add the columns ``score`` (0 to 1), ``predicted`` (1 if the score is at least ``threshold``) and ``worst_word``.

    ``worst_word`` is the highest-scoring word, or a word pair if that scores higher, with ties broken by byte order.
    A text without words scores 0 and has a null ``worst_word``.
    """

    def score_batch(
        scorer: Callable[[pa.Array], np.ndarray], texts: pa.Array
    ) -> dict[str, Any]:
        margins, worst_words = _text_margins(
            scorer, model.phrases, extract_word_variants(texts), len(texts)
        )
        return {
            "score": _sigmoid(margins @ model.curve) * np.not_equal(worst_words, None),
            "worst_word": worst_words,
        }

    score_udf = make_text_udf(
        score_batch,
        "score double, worst_word string",
        model.words.scorer,
        _SCORING_BATCH_BYTES,
    )
    scored = with_fields(documents, score_udf(make_valid_utf8("text")))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_sentences(
    toxic: Sequence[str], clean: Sequence[str], landmarks: int, cost: float
) -> ToxicityModel:
    """Train a model on in-memory texts. See ``train_toxicity``."""
    if not toxic:
        return ToxicityModel()
    toxic = _drop_near_duplicates(toxic)
    variants = extract_word_variants(pa.array([*toxic, *clean]))
    is_toxic = np.arange(len(toxic) + len(clean)) < len(toxic)
    pairs, word_support, pair_support = _compute_support(variants, is_toxic)
    # Also use each toxic pair, concatenated without its space, as a single-word example.
    toxic_pair_ids = np.flatnonzero(pair_support.in_toxic)
    strings = pa.concat_arrays(
        [
            variants.strings,
            _join_pairs(b"", *map(variants.strings.take, pairs[:, toxic_pair_ids])),
        ]
    )
    word_support = _Support(
        *np.hstack([word_support, np.array(pair_support)[:, toxic_pair_ids]])
    )
    insults = strings.take(
        _argsort_positive_desc(word_support.in_toxic * word_support.is_proven)[
            : landmarks // 2
        ]
    ).to_pylist()
    word_classifier = _fit_with_hard_negatives(
        partial(_fit_word_classifier, strings, insults), word_support, landmarks, cost
    )
    phrase_classifier = _fit_with_hard_negatives(
        partial(_fit_phrase_classifier, variants.strings, pairs),
        pair_support,
        landmarks // 8 + 2,
        cost,
    )
    if not (word_classifier or phrase_classifier):
        return ToxicityModel()
    word_classifier = word_classifier or WordClassifier()
    margins, _ = _text_margins(
        word_classifier.scorer(), phrase_classifier, variants, len(is_toxic)
    )
    return ToxicityModel(
        word_classifier, phrase_classifier, _fit_calibration(margins, is_toxic)
    )


def _join_pairs(
    separator: bytes, first_words: pa.Array, second_words: pa.Array
) -> pa.Array:
    return pc.binary_join_element_wise(
        first_words,
        second_words,
        pa.scalar(separator, second_words.type),
        null_handling="skip",
    )


def _drop_near_duplicates(texts: Sequence[str]) -> list[str]:
    """Deduplicate by minimum shingle hash, so rare words in a widely copied toxic text are not mistaken for insults."""
    hashes, offsets = hash_shingles(split_words(pa.array(texts)), 5)
    return list(dict(zip(np.minimum.reduceat(hashes, offsets[:-1]), texts)).values())


def _compute_support(
    variants: WordVariants, is_toxic: np.ndarray
) -> tuple[np.ndarray, _Support, _Support]:
    """Return the distinct adjacent word pairs as a two-row array, the word support and the pair support.

    A pair can be a witness only if it is significant and its toxic-to-clean ratio is over twice that of either word.
    """
    pair_ends = np.flatnonzero(variants.follows)
    vocab_size = len(variants.strings)
    encoded = pa.array(
        variants.numbers[pair_ends - 1].astype(np.int64) << 32
        | variants.numbers[pair_ends]
    ).dictionary_encode()
    pairs = np.array(np.divmod(encoded.dictionary.to_numpy(), 1 << 32))
    term_ids, num_terms = (
        np.append(variants.numbers, encoded.indices.to_numpy() + vocab_size),
        vocab_size + pairs.shape[1],
    )
    text_ids, sentence_ids = (
        np.append(column, column[pair_ends])
        for column in (variants.rows, variants.sentences)
    )
    order = np.lexsort([sentence_ids, term_ids.astype(np.int64) << 32 | text_ids])
    order = order[
        is_run_start(term_ids[order])
        | is_run_start(text_ids[order])
        | is_run_start(sentence_ids[order])
    ]
    term_ids, text_ids = term_ids[order], text_ids[order]
    in_toxic = is_toxic[text_ids]
    first_in_text = is_run_start(term_ids) | is_run_start(text_ids)

    toxic_doc_freq, clean_doc_freq = (
        np.bincount(term_ids[mask & first_in_text], None, num_terms)
        for mask in (in_toxic, ~in_toxic)
    )
    ratios = np.where(
        toxic_doc_freq > np.maximum(clean_doc_freq, 1),
        toxic_doc_freq / (clean_doc_freq + 1),
        0,
    )
    toxic_prior = (in_toxic.sum() + 1) / (len(in_toxic) + 2)
    log_likelihood_ratio = sum(
        observed
        * np.log(np.maximum(observed, 1) / (prior * (toxic_doc_freq + clean_doc_freq)))
        for observed, prior in (
            (toxic_doc_freq, toxic_prior),
            (clean_doc_freq, 1 - toxic_prior),
        )
    )
    is_significant = log_likelihood_ratio > np.log(num_terms + 1)
    ratios[vocab_size:] *= is_significant[vocab_size:] & (
        ratios[vocab_size:] > 2 * ratios[pairs].max(axis=0)
    )
    max_ratio_by_text = np.zeros(len(is_toxic))
    np.maximum.at(max_ratio_by_text, text_ids, ratios[term_ids])
    is_witness = in_toxic & (ratios[term_ids] > max_ratio_by_text[text_ids] / 2)
    support = np.array(
        [
            *(
                np.bincount(term_ids[mask], None, num_terms)
                for mask in (is_witness, ~in_toxic)
            ),
            is_significant,
        ]
    )
    return pairs, _Support(*support[:, :vocab_size]), _Support(*support[:, vocab_size:])


def _argsort_positive_desc(values: np.ndarray) -> np.ndarray:
    """Return the indices of the positive values, in descending order of value."""
    return np.argsort(-values, kind="stable")[: np.count_nonzero(values > 0)]


def _fit_with_hard_negatives(
    fit: Callable[..., tuple[_Machine, np.ndarray]],
    support: _Support,
    num_landmarks: int,
    cost: float,
) -> _Machine | None:
    """Fit with hard negative mining. Most clean examples are easy negatives, so each pass adds only the hardest."""
    positives = _argsort_positive_desc(support.in_toxic)
    negatives = _argsort_positive_desc(support.in_clean)[:num_landmarks]
    if not len(positives):
        return None
    for _ in range(_MINING_PASSES):
        landmarks = np.unique(
            np.append(positives[: (num_landmarks + 1) // 2], negatives)[:num_landmarks]
        )
        labels = np.repeat([1, -1], [len(positives), len(negatives)])
        costs = cost * np.sqrt(
            np.append(support.in_toxic[positives], support.in_clean[negatives])
        )
        classifier, scores = fit(
            np.append(positives, negatives), landmarks, partial(_fit_svm, labels, costs)
        )
        candidates = _argsort_positive_desc(scores * (support.in_clean > 0) - 0.05)
        if not len(
            new_negatives := candidates[~np.isin(candidates, negatives)][:num_landmarks]
        ):
            break
        negatives = np.append(negatives, new_negatives)
        negatives = negatives[np.argsort(-scores[negatives], kind="stable")]
    return classifier


def _fit_word_classifier(
    strings: pa.Array,
    insults: Sequence[bytes],
    examples: np.ndarray,
    landmarks: np.ndarray,
    solve: Callable,
) -> tuple[WordClassifier, np.ndarray]:
    examples = strings.take(examples)
    landmarks = strings.take(landmarks)
    containment_features = np.zeros((len(insults), len(examples)))
    for column, (rows, containment) in zip(
        containment_features, containment_scores(examples, insults)
    ):
        column[rows] = _CONTAINMENT_SCALE * containment
    whitening = _whitening_matrix(kernel_matrix(landmarks, landmarks))
    features = np.hstack(
        [containment_features.T, kernel_matrix(examples, landmarks) @ whitening]
    )
    containment_weights, kernel_weights = np.split(solve(features), [len(insults)])
    classifier = WordClassifier(
        landmarks,
        whitening @ kernel_weights,
        insults,
        _CONTAINMENT_SCALE * containment_weights,
    )
    return classifier, classifier.scorer()(strings)


def _fit_phrase_classifier(
    strings: pa.Array,
    pairs: np.ndarray,
    examples: np.ndarray,
    landmarks: np.ndarray,
    solve: Callable,
) -> tuple[PhraseClassifier, np.ndarray]:
    def pair_kernel(pair_ids: np.ndarray) -> np.ndarray:
        return np.multiply(
            *map(kernel_matrix, map(strings.take, pairs[:, pair_ids]), landmark_words)
        )

    landmark_words = list(map(strings.take, pairs[:, landmarks]))
    whitening = _whitening_matrix(pair_kernel(landmarks))
    classifier = PhraseClassifier(
        *landmark_words, whitening @ solve(pair_kernel(examples) @ whitening)
    )
    return classifier, classifier.values(strings, *pairs)


def _whitening_matrix(landmark_kernel: np.ndarray) -> np.ndarray:
    """Return the matrix that maps landmark kernel values to Nystroem features."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel.astype(np.float64))
    return eigenvectors[:, eigenvalues > 1e-4] / np.sqrt(
        eigenvalues[eigenvalues > 1e-4]
    )


def _fit_svm(labels: np.ndarray, costs: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Find the weights that minimise the L2-regularised squared hinge loss, using Newton's method."""

    def margin_violations(weights: np.ndarray) -> np.ndarray:
        return 1 - labels * (features @ weights - 1)

    def loss(weights: np.ndarray) -> float:
        return (
            weights @ weights + costs @ np.maximum(margin_violations(weights), 0) ** 2
        )

    weights = np.zeros(features.shape[1])
    while True:
        active = margin_violations(weights) >= 0
        weighted_features = features[active].T * costs[active]
        hessian = np.eye(len(weights)) + weighted_features @ features[active]
        step = (
            np.linalg.solve(hessian, weighted_features @ (labels[active] + 1)) - weights
        )
        next_weights = min(
            (weights + step / 2**halvings for halvings in range(10)), key=loss
        )
        if loss(next_weights) > 0.999 * loss(weights):
            return next_weights
        weights = next_weights


def _fit_calibration(margins: np.ndarray, is_toxic: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression regularised towards the prior. An upper bound on the Hessian prevents overshooting."""
    weights = np.array(_CALIBRATION_PRIOR)
    inv_hessian_bound = np.linalg.inv(margins.T @ margins / 4 + np.eye(len(weights)))
    for _ in range(500):
        weights += inv_hessian_bound @ (
            margins.T @ (is_toxic - _sigmoid(margins @ weights))
            - (weights - _CALIBRATION_PRIOR)
        )
    return tuple(weights.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _text_margins(
    scorer: Callable[[pa.Array], np.ndarray],
    phrase_classifier: PhraseClassifier | None,
    variants: WordVariants,
    num_texts: int,
) -> tuple[np.ndarray, list[str | None]]:
    """Return each text's calibration features (maximum margin, mean of the top 1%, constant 1) and most toxic word.

    The mean covers at least two words where available. A word's score is the maximum of its own and those of the
    pairs it forms with either of the two preceding words.
    """

    def quantize(values: np.ndarray) -> np.ndarray:
        return np.rint(values / _MARGIN_STEP).astype(np.int64)

    scores = quantize(scorer(variants.strings))[variants.numbers]
    paired_word_ids = np.full(len(variants.numbers), -1)
    if phrase_classifier:
        pair_ends = [
            np.flatnonzero(variants.follows),
            np.flatnonzero(variants.follows & np.roll(variants.follows, 1)),
        ]
        left = variants.numbers[np.append(pair_ends[0] - 1, pair_ends[1] - 2)]
        right = variants.numbers[np.append(*pair_ends)]
        for gap, pair_scores in enumerate(
            np.split(
                phrase_classifier.values(variants.strings, left, right),
                [len(pair_ends[0])],
            )
        ):
            to_update = pair_ends[gap][
                is_higher := (pair_scores := quantize(pair_scores * DECAY**gap))
                > scores[pair_ends[gap]]
            ]
            scores[to_update], paired_word_ids[to_update] = (
                pair_scores[is_higher],
                variants.numbers[to_update - gap - 1],
            )

    scores_desc = (1 << 31) - (
        np.sort(variants.rows.astype(np.int64) << 32 | (1 << 31) - scores) & 0xFFFFFFFF
    )
    word_counts = np.bincount(variants.rows, minlength=num_texts)
    text_starts = lengths_to_offsets(word_counts)[:-1]
    margins = [
        _MARGIN_STEP
        * sums(
            scores_desc[concat_ranges(text_starts, top_k)], lengths_to_offsets(top_k)
        )
        / np.maximum(top_k, 1)
        - 1
        for top_k in (
            np.minimum(word_counts, 1),
            np.minimum(word_counts, np.maximum(word_counts // 100, 2)),
        )
    ]
    max_indices = np.flatnonzero(scores == scores_desc[text_starts[variants.rows]])
    pair_words = map(
        variants.strings.take,
        (
            pa.array(
                paired_word_ids[max_indices], mask=paired_word_ids[max_indices] < 0
            ),
            variants.numbers[max_indices],
        ),
    )
    by_text = pa.table(
        {"row": variants.rows[max_indices], "name": _join_pairs(b" ", *pair_words)}
    ).group_by("row", use_threads=False)
    min_terms = by_text.aggregate([("name", "min")])
    worst_words = {
        row: term.decode()
        for row, term in zip(
            min_terms["row"].to_pylist(), min_terms["name_min"].to_pylist()
        )
    }
    return np.column_stack([*margins, np.ones(num_texts)]), list(
        map(worst_words.get, range(num_texts))
    )
