"""Compression-based binary text classification using zstandard dictionaries.

One dictionary is trained on non-toxic text, and one on the words that distinguish toxic text.
Toxic text consists mostly of ordinary language, so the second dictionary is combined with the
first. A window's gain is the number of bytes saved by adding the toxic dictionary. Each text is
scored on its few highest-gain windows, and thresholds calibrated on held-out texts map their
combined gain to a probability.
"""

from __future__ import annotations

import heapq
import math
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from halfstar.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Size and stride are in bytes of text. Windows overlap so that each word is fully contained in one.
WINDOW = 256
STRIDE = 224
WINDOWS_PER_BATCH = 4_096

# The top gains are combined by L2 norm, so several weak matches count but noise doesn't accumulate
# over long texts.
TOP_TOXIC_WINDOWS = 4

DICTIONARY_BYTES = 32 * 1024
SEGMENT_BYTES = 48

# The minimum number of samples zstandard needs to train a dictionary.
MIN_TRAINING_WINDOWS = 5

MIN_STEM_LENGTH = 4
MAX_STEM_LENGTH = 10

# A stem is discriminative if toxic texts account for at least this share of its occurrences, and
# for significantly more than expected by chance.
DISCRIMINATIVE_SHARE = 0.8
MAX_OCCURRENCES_PER_TEXT = 3

_SEPARATORS = (string.punctuation + string.whitespace).encode()
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
_CODES = np.random.RandomState(0).randint(0, 2**16, (16, 256)).astype("<u2")

# zstandard stores a window uncompressed unless it saves a minimum number of bytes, and doesn't
# search the last few bytes for matches.
_PADDING = bytes(64)


@dataclass(frozen=True)
class Dictionaries:
    """The raw content of the non-toxic (``ordinary``) and toxic compression dictionaries."""

    ordinary: bytes
    toxic: bytes

    @classmethod
    def train(
        cls, toxic_texts: Sequence[bytes], nontoxic_texts: Sequence[bytes]
    ) -> Dictionaries:
        """Train both dictionaries on texts normalized with :func:`plain`.

        The non-toxic dictionary is also trained on benign words that share a prefix with
        discriminative words, so that a shared prefix alone produces no gain.
        """
        if not toxic_texts or not nontoxic_texts:
            return cls(b"", b"")
        toxic_freqs = _count_document_frequencies(toxic_texts)
        nontoxic_freqs = _count_document_frequencies(nontoxic_texts)
        base_rate = sum(map(len, toxic_texts)) / sum(
            map(len, [*toxic_texts, *nontoxic_texts])
        )
        stems = _select_discriminative_stems(
            toxic_texts, toxic_freqs, nontoxic_freqs, base_rate
        )
        discriminative_words = {
            word for word in toxic_freqs if not stems.isdisjoint(_stems(word))
        }
        prefixes = {word[:MIN_STEM_LENGTH] for word in discriminative_words}
        prefix_matches = (
            word for word in nontoxic_freqs if word[:MIN_STEM_LENGTH] in prefixes
        )
        hard_negatives = {
            word for word in prefix_matches if stems.isdisjoint(_stems(word))
        }
        background = _train_dictionary(nontoxic_texts) + _train_dictionary(
            _filter_to_words(hard_negatives, nontoxic_texts)
        )
        return cls(
            background,
            _train_dictionary(_filter_to_words(discriminative_words, toxic_texts)),
        )

    def gains(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the L2 norm of the top window gains for each :func:`plain`-normalized text."""
        compress_with_toxic = _build_compressor(self.toxic + self.ordinary).compress
        compress_baseline = _build_compressor(
            bytes(len(self.toxic)) + self.ordinary
        ).compress

        def compute_gain(window: bytes) -> int:
            return max(
                len(compress_baseline(window + _PADDING))
                - len(compress_with_toxic(window + _PADDING)),
                0,
            )

        top_gains = (
            heapq.nlargest(TOP_TOXIC_WINDOWS, map(compute_gain, _iter_windows(text)))
            for text in texts
        )
        return np.fromiter((round(math.hypot(*gains)) for gains in top_gains), np.int64)


@dataclass(frozen=True)
class CompressionClassifier:
    """Two dictionaries and a calibration curve from ascending gains to toxicity probabilities."""

    dictionaries: Dictionaries
    thresholds: np.ndarray
    chances: np.ndarray

    @classmethod
    def calibrated(
        cls,
        dictionaries: Dictionaries,
        toxic_counts: Counter[int],
        nontoxic_counts: Counter[int],
    ) -> CompressionClassifier:
        """Build a classifier calibrated on the gain histograms of toxic and non-toxic texts."""
        return cls(dictionaries, *_calibrate(toxic_counts, nontoxic_counts))

    def scores(self, texts: Iterable[bytes]) -> np.ndarray:
        """Return the toxicity probability of each UTF-8 text."""
        return self.chances_at(self.dictionaries.gains(map(plain, texts)))

    def chances_at(self, gains: Sequence[int]) -> np.ndarray:
        """Interpolate the toxicity probability for each gain."""
        return np.interp(gains, self.thresholds, self.chances)


def plain(text: bytes) -> bytes:
    """Lowercase text, replace ASCII punctuation and whitespace with spaces, and append a space."""
    return text.decode(errors="replace").lower().encode().translate(_TO_SPACE) + b" "


def _encode_word_prefixes(text: bytes) -> bytes:
    """Encode each byte as a two-byte hash of the word prefix ending at that byte.

    Matches can then only start at the beginning of a word, so "class" doesn't match the word formed
    by its last three letters. Words with a common stem still share an encoded prefix.
    """
    byte_values = np.frombuffer(b" " + text, np.uint8)
    positions = np.arange(len(text))
    word_start = np.maximum.accumulate(
        np.where(byte_values[:-1] == ord(" "), positions, 0)
    )
    terms = _CODES[(positions - word_start) & (len(_CODES) - 1), byte_values[1:]]
    prefix_sums = terms.cumsum(dtype=_CODES.dtype)
    return (prefix_sums - (prefix_sums - terms)[word_start]).tobytes()


def _iter_windows(text: bytes) -> Iterator[bytes]:
    batch_bytes = WINDOWS_PER_BATCH * STRIDE
    code_size = _CODES.itemsize
    for batch_start in range(0, len(text), batch_bytes):
        encoded = _encode_word_prefixes(
            text[batch_start : batch_start + batch_bytes + WINDOW]
        )
        for start in range(0, min(batch_bytes, len(text) - batch_start), STRIDE):
            yield encoded[start * code_size : (start + WINDOW) * code_size]


def _train_dictionary(texts: Iterable[bytes]) -> bytes:
    """Train a dictionary on the texts' windows, or concatenate the windows if there are too few."""
    windows = [window for text in texts for window in _iter_windows(text)]
    if len(windows) < MIN_TRAINING_WINDOWS:
        return b"".join(windows)
    params = {"k": SEGMENT_BYTES, "d": 8, "steps": 1, "split_point": 1.0}
    return zstandard.train_dictionary(DICTIONARY_BYTES, windows, **params).as_bytes()


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        window_log=18,
        hash_log=17,
        chain_log=17,
        search_log=5,
        min_match=6,
        strategy=zstandard.STRATEGY_GREEDY,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _count_document_frequencies(texts: Iterable[bytes]) -> Counter[bytes]:
    """Count the number of texts containing each word."""
    counts: Counter[bytes] = Counter()
    for text in texts:
        counts.update(set(text.split()))
    return counts


def _filter_to_words(vocabulary: set[bytes], texts: Iterable[bytes]) -> list[bytes]:
    """Reduce each text to its sorted, distinct words that are in ``vocabulary``."""
    return [
        b"".join(w + b" " for w in sorted(vocabulary.intersection(t.split())))
        for t in texts
    ]


def _stems(word: bytes) -> list[bytes]:
    lengths = range(MIN_STEM_LENGTH, min(len(word), MAX_STEM_LENGTH) + 1)
    return [word + b" ", *(word[:length] for length in lengths)]


def _select_discriminative_stems(
    toxic_texts: Sequence[bytes],
    toxic_freqs: Counter[bytes],
    nontoxic_freqs: Counter[bytes],
    base_rate: float,
) -> set[bytes]:
    """Select the words and prefixes associated with toxic texts by a likelihood-ratio test.

    Occurrences are counted by distinct left and right context, so duplicated passages count once.
    Counts are also capped so that no single text can make a stem frequent.
    """
    toxic_counts = Counter()
    nontoxic_counts = Counter()
    for word, count in toxic_freqs.items():
        for stem in _stems(word):
            toxic_counts[stem] += count
    for word, count in nontoxic_freqs.items():
        for stem in toxic_counts.keys() & _stems(word):
            nontoxic_counts[stem] += count

    def is_discriminative(stem: bytes, n_toxic: int) -> bool:
        toxic_share = n_toxic / (n_toxic + nontoxic_counts[stem])
        if toxic_share < max(DISCRIMINATIVE_SHARE, base_rate):
            return False
        nontoxic_term = nontoxic_counts[stem] and nontoxic_counts[stem] * math.log(
            (1 - toxic_share) / (1 - base_rate)
        )
        return n_toxic * math.log(toxic_share / base_rate) + nontoxic_term > math.log(
            len(toxic_freqs)
        )

    candidates = {
        s
        for s, n in toxic_counts.items()
        if n > 1 and is_discriminative(s, MAX_OCCURRENCES_PER_TEXT * n)
    }
    stems_by_word = {
        word: stems
        for word in toxic_freqs
        if (stems := candidates.intersection(_stems(word)))
    }
    contexts = {stem: (set(), set(), set()) for stem in candidates}
    for text_id, text in enumerate(toxic_texts):
        tokens = [b"", *text.split(), b""]
        for prev_word, word, next_word in zip(tokens, tokens[1:], tokens[2:]):
            for stem in stems_by_word.get(word, ()):
                for seen, value in zip(contexts[stem], (prev_word, next_word, text_id)):
                    seen.add(value)
    return {
        stem
        for stem, (prev_words, next_words, text_ids) in contexts.items()
        if is_discriminative(
            stem,
            min(
                len(prev_words),
                len(next_words),
                MAX_OCCURRENCES_PER_TEXT * len(text_ids),
            ),
        )
    }


def _calibrate(
    toxic_counts: Counter[int], nontoxic_counts: Counter[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return ascending gains and their toxicity probabilities.

    Fits an isotonic regression with the pool-adjacent-violators algorithm.
    """
    base_rate = toxic_counts.total() / max(
        toxic_counts.total() + nontoxic_counts.total(), 1
    )
    pools: list[tuple[list[int], float, float]] = []
    for gain in sorted({0, *toxic_counts, *nontoxic_counts}):
        # Zero gain is uninformative, so smooth it with one pseudo-observation at the base rate.
        pseudocount = float(gain == 0)
        pool = (
            [gain],
            toxic_counts[gain] + pseudocount * base_rate,
            toxic_counts[gain] + nontoxic_counts[gain] + pseudocount,
        )
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = tuple(
                previous + current for previous, current in zip(pools.pop(), pool)
            )
        pools.append(pool)
    points = [
        (gain, n_toxic / weight) for gains, n_toxic, weight in pools for gain in gains
    ]
    return tuple(np.array(column) for column in zip(*points))
