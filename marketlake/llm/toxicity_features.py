"""Vectorized extraction of the toxicity model's dense features from batches of texts."""

import string
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from marketlake.llm.tokens import WORDS, Sequences, Utf8, normalize_texts, splitmix64

# Second-person pronouns in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself yourselves u ur
    du dich dir dein deine deiner euch euer eure
    tu toi te ton ta tes vous votre vos
    tú ti tus contigo usted ustedes vosotros
"""
# Leetspeak characters and the letters they map to.
LOOKALIKES, MEANT = b"013457@$!", b"oieastasi"

# Prefix lengths used as stems. Only prefixes shorter than the word itself are used.
STEM_BYTES = range(4, 9)
PROXIMITY_WINDOW = 5
# Minimum evidence score (log-likelihood ratio) for each of the three lexicon tiers.
EVIDENCE_LEVELS = {"possible": 6.0, "likely": 10.0, "certain": 16.0}

FEATURES = (
    *(
        f"{level}_{kind}_density"
        for kind in ("word", "stem")
        for level in EVIDENCE_LEVELS
    ),
    "lexicon_density",
    "strongest_evidence",
    "second_person_density",
    "addressed_density",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "disguise_rate",
    "stretch_rate",
    "log_words",
)


def _make_byte_mask(characters: bytes) -> bytes:
    return bytes(byte in characters for byte in range(256))


_LETTERS = _make_byte_mask(string.ascii_letters.encode())
_CAPITALS = _make_byte_mask(string.ascii_uppercase.encode())
_PUNCTUATION = _make_byte_mask(string.punctuation.encode())
_EXCLAMATIONS = _make_byte_mask(b"!?")
_OBFUSCATION_CHARS = _make_byte_mask(LOOKALIKES + b"*#")
_DEOBFUSCATION_TABLE = np.frombuffer(bytes.maketrans(LOOKALIKES, MEANT), np.uint8)


@dataclass(frozen=True)
class Lexicon:
    """Sorted word and stem hashes, each with a toxicity evidence score."""

    terms: np.ndarray
    evidence: np.ndarray

    @classmethod
    def of(cls, table: pa.Table) -> "Lexicon":
        table = table.sort_by("term")
        return cls(table["term"].to_numpy(), table["evidence"].to_numpy())

    def look_up(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the ``terms`` found in the lexicon, and their evidence scores."""
        lexicon_indices = pc.index_in(terms.view(np.int64), pa.array(self.terms))
        matched_indices = np.flatnonzero(
            lexicon_indices.is_valid().to_numpy(zero_copy_only=False)
        )
        return matched_indices, self.evidence[lexicon_indices.drop_null().to_numpy()]


class _NormalizedWords:
    """Tokenized texts, case-folded, stripped of punctuation and with leetspeak decoded."""

    def __init__(self, texts: pa.Array):
        text = normalize_texts(texts)
        data = np.frombuffer(text.data, np.uint8).copy()
        obfuscated = _find_obfuscated_positions(text)
        data[obfuscated] = _DEOBFUSCATION_TABLE[data[obfuscated]]
        self._text = replace(text, data=data.tobytes())
        self._starts, self._lengths = self._text.spans(WORDS)
        self.whole = Sequences(
            self._text.hash(self._starts, self._lengths),
            np.searchsorted(self._starts, text.bounds),
        )

    def stems(self, indices: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each stem length, yield the indices of the longer words and their stem hashes."""
        for length in STEM_BYTES:
            indices = indices[self._lengths[indices] > length]
            yield indices, splitmix64(
                self._text.hash(self._starts[indices], np.full(len(indices), length))
            )


def counted_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and their stems, hashed as in a :class:`Lexicon`.

    A repeated word is counted once, but a stem is counted once per distinct word that shares it.
    """
    words = _NormalizedWords(texts)
    dedup_keys = words.whole.hashes + splitmix64(words.whole.owners.view(np.uint64))
    first_indices = np.sort(np.unique(dedup_keys, return_index=True)[1])
    term_groups = [
        (first_indices, words.whole.hashes[first_indices]),
        *words.stems(first_indices),
    ]
    word_indices, terms = map(np.concatenate, zip(*term_groups))
    order = np.argsort(word_indices, kind="stable")
    return Sequences(
        terms[order], np.searchsorted(word_indices[order], words.whole.bounds)
    ).to_arrow()


def dense_features(lexicon: Lexicon, texts: pa.Array) -> pa.Array:
    """Compute the :data:`FEATURES` vector for each text. Null or empty texts get all zeros."""
    words = _NormalizedWords(texts)
    columns = _lexicon_features(lexicon, words) | _spelling_features(Utf8.of(texts))
    columns["log_words"] = np.log1p(words.whole.lengths)
    values = np.column_stack([columns[name] for name in FEATURES]).ravel()
    offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(offsets, values)


def _find_obfuscated_positions(text: Utf8) -> np.ndarray:
    """Return the byte positions in runs of one or two leetspeak or mask characters between letters."""
    is_letter = text.flags(_LETTERS)
    is_obfuscation = text.flags(_OBFUSCATION_CHARS)
    positions = np.flatnonzero(is_obfuscation)
    before = positions - 1 - is_obfuscation[positions - 1]
    after = positions + 1 + is_obfuscation[positions + 1]
    return positions[(is_letter[before] & is_letter[after]) > 0]


def _lexicon_features(
    lexicon: Lexicon, normalized: _NormalizedWords
) -> dict[str, np.ndarray]:
    words = normalized.whole
    text_indices = normalized.whole.owners

    def density(word_indices: np.ndarray) -> np.ndarray:
        return np.bincount(
            text_indices[word_indices], minlength=len(words)
        ) / np.maximum(words.lengths, 1)

    evidence = {
        "word": np.zeros(len(text_indices)),
        "stem": np.zeros(len(text_indices)),
    }
    np.maximum.at(evidence["word"], *lexicon.look_up(words.hashes))
    for stemmed_indices, stem_hashes in normalized.stems(np.arange(len(text_indices))):
        matched_stems, scores = lexicon.look_up(stem_hashes)
        np.maximum.at(evidence["stem"], stemmed_indices[matched_stems], scores)
    max_per_word = np.maximum(*evidence.values())
    matches = np.flatnonzero(max_per_word > 0)
    max_per_text = np.zeros(len(words))
    np.maximum.at(max_per_text, text_indices[matches], max_per_word[matches])
    likely_matches = matches[max_per_word[matches] >= EVIDENCE_LEVELS["likely"]]

    pronoun_hashes = normalize_texts(pa.array([SECOND_PERSON])).tokens(WORDS).hashes
    pronoun_indices = np.flatnonzero(np.isin(words.hashes, pronoun_hashes))
    window_start = np.maximum(
        likely_matches - PROXIMITY_WINDOW, words.bounds[text_indices[likely_matches]]
    )
    window_end = np.minimum(
        likely_matches + PROXIMITY_WINDOW + 1,
        words.bounds[text_indices[likely_matches] + 1],
    )
    is_near_pronoun = np.searchsorted(pronoun_indices, window_end) > np.searchsorted(
        pronoun_indices, window_start
    )
    return {
        f"{name}_{kind}_density": density(matches[evidence[kind][matches] >= threshold])
        for kind in evidence
        for name, threshold in EVIDENCE_LEVELS.items()
    } | {
        "lexicon_density": density(likely_matches),
        "strongest_evidence": np.minimum(max_per_text, 2 * EVIDENCE_LEVELS["certain"]),
        "second_person_density": density(pronoun_indices),
        "addressed_density": density(likely_matches[is_near_pronoun]),
    }


def _spelling_features(text: Utf8) -> dict[str, np.ndarray]:
    def rate(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, text.bounds)) / np.diff(text.bounds)

    data = np.frombuffer(text.data, np.uint8)
    is_tripled = (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    return {
        "capital_rate": rate(np.flatnonzero(text.flags(_CAPITALS))),
        "punctuation_rate": rate(np.flatnonzero(text.flags(_PUNCTUATION))),
        "exclamation_rate": rate(np.flatnonzero(text.flags(_EXCLAMATIONS))),
        "disguise_rate": rate(_find_obfuscated_positions(text)),
        "stretch_rate": rate(np.flatnonzero(is_tripled & text.flags(_LETTERS)[2:])),
    }
