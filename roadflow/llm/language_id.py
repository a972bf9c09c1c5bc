"""Language identification with a byte-level bidirectional GRU.

Each text is split into consecutive windows, which are processed in both directions. The two hidden
states at each byte yield language probabilities, which are averaged over the document.

The network can only predict languages it was trained on, and is overconfident on unseen scripts.
Scores are therefore scaled by the fraction of the text written in known scripts.
"""

from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, octet_length, struct

from roadflow.functions.segments import (
    lengths_to_offsets,
    get_segment_ids,
    reduce_segments,
    get_segment_positions,
)
from roadflow.llm.recurrent import (
    Adam,
    GRULayer,
    ForwardCache,
    Weights,
    softmax,
    softmax_gradients,
)
from roadflow.llm.sampling import bounded_sample, sample_excerpt
from roadflow.llm.shared import CachedBroadcast
from roadflow.llm.text import TextBatch, with_text_results

UNDETERMINED = "und"
WINDOW_BYTES = 64

_PADDING_ID = 256
_DIRECTIONS = ("forward", "backward")
_EXCERPT_CHARS = 512
_TRAIN_BATCH_SIZE = 96
_INFERENCE_BATCH_SIZE = 512
_LEARNING_RATE = 0.02
# A script is known if its lead byte makes up at least this fraction of any language's sampled bytes.
_MIN_SCRIPT_SHARE = 0.001
# Byte length of a non-ASCII character, indexed by its UTF-8 lead byte, which also indicates its script.
_UTF8_MULTIBYTE_LENGTHS = np.repeat(np.uint8([0, 2, 3, 4]), [192, 32, 16, 16])
_HAS_LETTER = r"coalesce(text RLIKE r'\p{L}', false)"


class ByteNetwork:
    """A bidirectional GRU that classifies each byte of input shaped ``(bytes, windows)``."""

    def __init__(self, languages: int, size: int, rng: np.random.Generator):
        shapes = {"output.weight": (languages, 2 * size), "output.bias": (languages,)}
        for direction in _DIRECTIONS:
            shapes |= GRULayer.shapes(direction, _PADDING_ID + 1, size)
        self.weights = Weights.random(shapes, rng)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities shaped ``(languages, bytes, windows)``, with 0 for padding."""
        _, _, states = self._read(windows, learn=False)
        probs = softmax(
            states, self.weights["output.weight"], self.weights["output.bias"]
        )
        return probs.reshape(-1, *windows.shape) * (windows != _PADDING_ID)

    def gradients(self, windows: np.ndarray, languages: np.ndarray) -> Weights:
        """Return gradients of the mean per-byte cross-entropy, given each window's language."""
        layers, caches, states = self._read(windows, learn=True)
        gradients = self.weights.zeros()
        valid_positions = np.flatnonzero(windows != _PADDING_ID)
        d_states = np.zeros_like(states)
        (
            d_states[valid_positions],
            gradients["output.weight"],
            gradients["output.bias"],
        ) = softmax_gradients(
            states[valid_positions],
            self.weights["output.weight"],
            self.weights["output.bias"],
            languages[valid_positions % len(languages)],
        )
        d_forward, d_backward = np.split(
            d_states.reshape(*windows.shape, -1), 2, axis=2
        )
        for layer, cache, d_layer_states in zip(
            layers, caches, (d_forward, d_backward[::-1])
        ):
            layer.backpropagate(cache, np.ascontiguousarray(d_layer_states), gradients)
        gradients.flat /= len(valid_positions)
        return gradients

    def _read(
        self, windows: np.ndarray, learn: bool
    ) -> tuple[list, list[ForwardCache], np.ndarray]:
        """Run both directions and return the layers, caches and concatenated hidden states."""
        layers = [
            GRULayer(self.weights, direction, hold=_PADDING_ID)
            for direction in _DIRECTIONS
        ]
        caches = [
            layer.run(inputs, learn=learn)
            for layer, inputs in zip(layers, (windows, windows[::-1]))
        ]
        states = np.concatenate([caches[0].states, caches[1].states[::-1]], axis=2)
        return layers, caches, states.reshape(windows.size, -1)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained language classifier and its sorted language labels.

    ``foreign_sizes`` maps each UTF-8 lead byte of an unknown script to the character's byte length,
    and all other bytes to 0.
    """

    languages: list[str]
    network: ByteNetwork
    foreign_sizes: bytes

    def identify(
        self,
        documents_df: DataFrame,
        label_bytes: bool = False,
        runner_up: bool = False,
    ) -> DataFrame:
        """Add each document's most likely language as ``lang_pred``, along with its ``score``.

        Only the ``text`` column is used. Texts that are null or contain no letters get ``und`` and
        a score of 0, as do all texts if the training set was empty. Texts in an unknown script get
        a known language with a low score. Ties are broken by language name.

        With ``label_bytes``, ``byte_languages`` holds an index into ``languages`` for each byte of
        the text. With ``runner_up``, ``second_score`` holds the score of the second most likely
        language, or 0 if there is none.
        """
        broadcast_model = CachedBroadcast(documents_df.sparkSession, self)
        output_flags = (label_bytes, runner_up)

        def predict(texts: TextBatch, has_letter: pa.Array) -> tuple:
            model = broadcast_model.value
            probs, labels = model._label(texts, label_bytes)
            is_classifiable = has_letter.to_numpy(zero_copy_only=False) & bool(
                model.languages
            )
            language_names = np.array([*model.languages, UNDETERMINED], object)
            predictions = np.where(is_classifiable, probs.argmax(axis=1), -1)
            sorted_probs = np.sort(np.pad(probs, ((0, 0), (1, 0)))).clip(0, 1)
            second_scores, top_scores = (
                sorted_probs[:, -2:].T * model._known_share(texts) * is_classifiable
            )
            return (
                language_names[predictions],
                top_scores,
                *compress((labels, second_scores), output_flags),
            )

        optional_fields = compress(
            ("byte_languages binary", "second_score double"), output_flags
        )
        schema = ", ".join(["lang_pred string", "score double", *optional_fields])
        return with_text_results(documents_df, predict, schema, expr(_HAS_LETTER))

    def keep_identified(
        self,
        documents_df: DataFrame,
        min_score: float = 0.5,
        languages: list[str] | None = None,
        min_pair_score: float = 0.75,
    ) -> DataFrame:
        """Filter to documents that score at least ``min_score`` in one of ``languages``.

        Rows are returned unchanged, and ``languages`` defaults to all known languages. Bilingual
        texts also pass if their top two scores sum to at least ``min_pair_score``. Texts shorter
        than one window skip the score thresholds, as they are too short to classify confidently.
        """
        packed_df = documents_df.select(struct("*").alias("row"), "text")
        predictions_df = self.identify(packed_df, runner_up=True)
        is_allowed_language = col("lang_pred").isin(
            self.languages if languages is None else languages
        )
        is_confident_or_short = (col("score") >= min_score) | (
            octet_length("text") < WINDOW_BYTES
        )
        is_bilingual = col("score") + col("second_score") >= min_pair_score
        return predictions_df.filter(
            is_allowed_language & (is_confident_or_short | is_bilingual)
        ).select("row.*")

    def _known_share(self, texts: TextBatch) -> np.ndarray:
        char_sizes = np.frombuffer(texts.data.translate(self.foreign_sizes), np.uint8)
        positions = np.flatnonzero(char_sizes)
        unknown_bytes = reduce_segments(
            char_sizes[positions],
            np.searchsorted(positions, texts.offsets),
            dtype=np.int64,
        )
        return (1 - unknown_bytes / np.maximum(texts.lengths, 1)).clip(0)

    def _label(
        self, texts: TextBatch, label_bytes: bool
    ) -> tuple[np.ndarray, pa.Array | None]:
        """Return each text's mean language probabilities and, optionally, its per-byte labels."""
        data = np.frombuffer(texts.data.lower(), np.uint8)
        offsets = lengths_to_offsets(-(-texts.lengths // WINDOW_BYTES))
        text_indices = get_segment_ids(offsets)
        starts = (
            texts.offsets[text_indices] + get_segment_positions(offsets) * WINDOW_BYTES
        )
        prob_sums = np.zeros((len(text_indices), max(1, len(self.languages))))
        labels = []
        for batch_start in range(0, len(text_indices), _INFERENCE_BATCH_SIZE):
            batch_slice = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            windows = _windows(
                data, starts[batch_slice], texts.offsets[text_indices[batch_slice] + 1]
            )
            probs = self.network.probabilities(windows)
            prob_sums[batch_slice] = probs.sum(axis=1).T
            if label_bytes:
                labels.append(
                    probs.argmax(axis=0).T[windows.T != _PADDING_ID].astype(np.uint8)
                )
        mean_probs = (
            reduce_segments(prob_sums, offsets) / np.maximum(texts.lengths, 1)[:, None]
        )
        return mean_probs, (
            TextBatch(b"".join(labels), texts.offsets).to_arrow()
            if label_bytes
            else None
        )


def fit_language_identifier(
    labelled_df: DataFrame,
    max_documents: int = 20_000,
    updates: int = 400,
    state_size: int = 16,
    seed: int = 0,
) -> LanguageIdentifier:
    """Train a language identifier on ``text`` and ``lang`` using backpropagation through time.

    Samples at most ``max_documents`` rows, balanced across languages, and takes one excerpt from
    an arbitrary position in each text. Rows with no language or no letters are dropped, and
    duplicate rows count once.
    """
    examples_df = labelled_df.select(
        col("lang").cast("string"), sample_excerpt(_EXCERPT_CHARS)
    )
    sample = (
        bounded_sample(examples_df, max_documents, "lang").filter(_HAS_LETTER).toArrow()
    )
    languages, targets = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    rng = np.random.default_rng(seed)
    network = ByteNetwork(max(1, len(languages)), state_size, rng)
    texts = TextBatch.of(sample["text"].combine_chunks())
    if len(languages) > 1:
        _train_network(network, texts, targets, updates, rng)
    return LanguageIdentifier(
        languages.tolist(), network, _get_unknown_script_char_sizes(texts, targets)
    )


def _get_unknown_script_char_sizes(texts: TextBatch, targets: np.ndarray) -> bytes:
    data = np.frombuffer(texts.data, np.uint8)
    byte_labels = np.repeat(targets.astype(np.uint8), texts.lengths)
    char_sizes = _UTF8_MULTIBYTE_LENGTHS.copy()
    for language in np.unique(targets):
        counts = np.bincount(data[byte_labels == language], minlength=len(char_sizes))
        char_sizes[counts >= _MIN_SCRIPT_SHARE * counts.sum()] = 0
    return char_sizes.tobytes()


def _train_network(
    network: ByteNetwork,
    texts: TextBatch,
    targets: np.ndarray,
    updates: int,
    rng: np.random.Generator,
) -> None:
    data = np.frombuffer(texts.data.lower(), np.uint8)
    sample_weights = 1 / np.bincount(targets)[targets]
    optimiser = Adam(network.weights)
    for step in range(updates):
        batch_indices = rng.choice(
            len(texts), _TRAIN_BATCH_SIZE, p=sample_weights / sample_weights.sum()
        )
        starts = texts.offsets[batch_indices]
        ends = texts.offsets[batch_indices + 1]
        windows = _windows(data, rng.integers(starts, ends), ends)
        learning_rate = _LEARNING_RATE * (1 - step / updates)
        optimiser.step(
            network.gradients(windows, targets[batch_indices]), learning_rate
        )


def _windows(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Extract a fixed-size byte window at each start offset, padding from its end offset onward."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return np.where(
        positions < ends, data.take(positions, mode="clip"), np.intp(_PADDING_ID)
    )
