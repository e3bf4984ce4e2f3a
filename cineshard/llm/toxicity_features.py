"""Dense features for toxicity scoring, computed over whole texts with Arrow."""

import string
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cineshard.llm.arrays import Words

# Common insults and second-person pronouns in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch clown disgusting dumb fool fuck fucking hate idiot idiots imbecile jerk
    loser losers moron morons pathetic scum shit stupid trash ugly worthless
    abschaum arschloch dumm dummkopf trottel versager abruti connard crétin imbécile ordure salaud
    basura cabrón estúpido gilipollas idiota imbécil
""".split()
SECOND_PERSON = """
    you your yours yourself you're du dich dir dein deine tu toi vous votre tú usted eres
""".split()

# Minimum word weights for the weak, medium and strong lexicon levels.
LEXICON_LEVELS = (0.4, 0.65, 0.85)
STEM_LENGTHS = (3, 4, 5, 6, 7)

_PROXIMITY_WORDS = 4
_PUNCTUATION = string.punctuation + "¡¿«»“”‘’…"
_LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
    "!": "i",
}
# Matches digits or symbols between letters ("id10t") and letters split by separators ("s.c.u.m").
_OBFUSCATED = r"^\pL+(?:[013457@$!*#]{1,3}\pL+){1,3}$|^(?:\pL[.*_-]){3,}\pL$"
_ELONGATED = "|".join(letter * 4 for letter in string.ascii_lowercase)


@dataclass(frozen=True)
class Lexicon:
    """Terms (see ``extract_terms``) weighted from 0 (harmless) to 1 (certainly toxic)."""

    terms: pa.Array
    weights: np.ndarray

    @classmethod
    def of(cls, weights: Mapping[str, float]) -> "Lexicon":
        return cls(
            pa.array(list(weights), pa.string()), np.array([*weights.values(), 0.0])
        )

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the maximum term weight for each normalized word."""
        term_indices = (
            pc.index_in(terms, self.terms).fill_null(-1)
            for terms in extract_terms(words)
        )
        return np.max(
            [self.weights[indices.to_numpy()] for indices in term_indices], axis=0
        )


def normalize_words(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase, trim punctuation and deobfuscate. Return the words and a mask of the obfuscated ones."""
    trimmed = pc.utf8_trim(pc.utf8_lower(words.cast(pa.string())), _PUNCTUATION)
    is_obfuscated = pc.match_substring_regex(trimmed, _OBFUSCATED)
    deobfuscated = pc.replace_substring_regex(
        trimmed.filter(is_obfuscated), "[.*_-]", ""
    )
    for symbol, letter in _LEETSPEAK_MAP.items():
        deobfuscated = pc.replace_substring(deobfuscated, symbol, letter)
    return pc.replace_with_mask(trimmed, is_obfuscated, deobfuscated), np.asarray(
        is_obfuscated
    )


def extract_terms(normalized_words: pa.Array) -> list[pa.Array]:
    """Return the full words, marked by a trailing space, and their prefixes to match inflections."""
    stems = [
        pc.utf8_slice_codeunits(normalized_words, 0, length) for length in STEM_LENGTHS
    ]
    return [pc.binary_join_element_wise(normalized_words, "", " "), *stems]


def dense_features(texts: pa.Array, lexicon: Lexicon) -> dict[str, np.ndarray]:
    """Compute one value per text for each feature. All features are 0 for a text with no words."""
    (vocabulary, word_ids, text_ids), num_texts = Words.of(texts), len(texts)
    normalized_words, is_obfuscated = normalize_words(vocabulary)

    def sum_per_text(word_values: np.ndarray | pa.Array) -> np.ndarray:
        return np.bincount(text_ids, np.asarray(word_values)[word_ids], num_texts)

    def count_distinct_per_text(mask: np.ndarray) -> np.ndarray:
        hit_positions = np.flatnonzero(mask[word_ids])
        pairs = np.unique(text_ids[hit_positions] << 32 | word_ids[hit_positions])
        return np.bincount(pairs >> 32, minlength=num_texts)

    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    word_counts = np.bincount(text_ids, minlength=num_texts)
    word_denom = np.maximum(word_counts, 1)
    char_denom = np.maximum(sum_per_text(word_lengths), 1)
    is_insult = np.asarray(pc.is_in(normalized_words, pa.array(INSULTS)))
    is_second_person = np.asarray(pc.is_in(normalized_words, pa.array(SECOND_PERSON)))
    weights = np.maximum(lexicon.weigh(normalized_words), is_insult)

    features = {"log_words": np.log1p(word_counts)}
    for name, word_mask in {
        "insult": is_insult,
        **{str(w): weights >= w for w in LEXICON_LEVELS},
    }.items():
        hits = sum_per_text(word_mask)
        features[f"{name}_hits"] = hits
        features[f"{name}_density"] = hits / word_denom
        features[f"{name}_variety"] = count_distinct_per_text(word_mask)

    toxic_positions = np.flatnonzero((weights >= LEXICON_LEVELS[1])[word_ids])
    distance = _distance_to_nearest(
        toxic_positions, np.flatnonzero(is_second_person[word_ids]), text_ids
    )
    closeness = np.zeros(num_texts)
    np.maximum.at(closeness, text_ids[toxic_positions], 1 / (1 + distance))
    punctuation_counts = (
        word_lengths - pc.utf8_length(pc.utf8_trim(vocabulary, _PUNCTUATION)).to_numpy()
    )
    return features | {
        "second_person_rate": sum_per_text(is_second_person) / word_denom,
        "second_person_closeness": closeness,
        "hits_near_second_person": np.bincount(
            text_ids[toxic_positions], distance <= _PROXIMITY_WORDS, num_texts
        ),
        "capitalised_rate": sum_per_text(
            pc.not_equal(vocabulary, pc.utf8_lower(vocabulary))
        )
        / word_denom,
        "shouted_rate": sum_per_text(
            np.asarray(pc.utf8_is_upper(vocabulary)) & (word_lengths > 2)
        )
        / word_denom,
        "punctuation_rate": sum_per_text(punctuation_counts) / char_denom,
        "exclamation_rate": sum_per_text(pc.count_substring(vocabulary, "!"))
        / word_denom,
        "question_rate": sum_per_text(pc.count_substring(vocabulary, "?")) / word_denom,
        "obfuscation_rate": sum_per_text(is_obfuscated) / word_denom,
        "obfuscated_hits": sum_per_text(is_obfuscated & (weights >= LEXICON_LEVELS[1])),
        "stretched_rate": sum_per_text(
            pc.match_substring_regex(normalized_words, _ELONGATED)
        )
        / word_denom,
    }


def _distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each position's distance in words to the nearest target in its text, or infinity if none."""
    distance = np.full(len(positions), np.inf)
    for offset in (-1, 0) if len(targets) else ():
        candidates = targets.take(
            np.searchsorted(targets, positions) + offset, mode="clip"
        )
        candidate_distance = np.where(
            text_ids[candidates] == text_ids[positions],
            np.abs(candidates - positions),
            np.inf,
        )
        distance = np.minimum(distance, candidate_distance)
    return distance
