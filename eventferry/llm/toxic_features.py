"""Dense features for toxicity classification, computed from the text alone."""

import re
import string
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventferry.llm import arrays
from eventferry.llm.arrays import EncodedWords

# Common English abusive terms. Training learns additional toxic terms from the corpus.
LEXICONS = {
    "insult": """
        bastard clown coward creep cretin degenerate disgusting dumb dumbass filth fool freak idiot
        idiotic ignorant imbecile jerk liar loser lowlife moron moronic pathetic pig scum scumbag
        stupid trash ugly useless vermin vile worthless
    """.split(),
    "profanity": """
        arse ass asshole bitch bullshit crap damn dick fuck fucked fucker fucking piss prick shit
        shitty slut wanker whore
    """.split(),
    "threat": "beat burn choke destroy die hate hurt kill murder punch shoot stab strangle".split(),
}
# Second-person pronouns and possessives in English, German, French and Spanish.
SECOND_PERSON = """
    you your yours yourself you're u ur du dich dir dein deine euch tu toi ton tes vous votre tú
    usted ustedes vosotros
""".split()
# Prefix stems group a word's inflections and compounds, which are individually too rare to learn.
STEM_LENGTHS = (4, 5, 6, 7)
# Smooth rates by adding the length of a neutral sentence, to avoid extreme values for short texts.
PADDING_WORDS, PADDING_BYTES = 15, 84

FEATURES = (
    *(f"{name}_hits" for name in (*LEXICONS, "learned", "any")),
    *(f"{name}_density" for name in (*LEXICONS, "learned", "any")),
    "learned_evidence",
    "learned_evidence_density",
    "strongest_learned_term",
    "second_person_density",
    "second_person_proximity",
    "capital_rate",
    "punctuation_rate",
    "exclamation_rate",
    "obfuscation_rate",
    "obfuscated_hits",
    "log_words",
)

# Matches digits or symbols mixed with letters, or the same letter three times in a row.
_OBFUSCATION_PATTERN = "|".join(
    [
        r"[a-z][0-9@$*!._-]+[a-z]",
        r"^[0-9][a-z]{3}",
        *(3 * letter for letter in string.ascii_lowercase),
    ]
)
# Maps leetspeak characters to letters and removes separators.
_LEETSPEAK_TABLE = str.maketrans("013457@$!", "oieastasi", "._-")
_REPEATED_LETTER_PATTERN = re.compile(r"([a-z])\1+")

_CAPITAL = arrays.byte_lookup_table(string.ascii_uppercase)
_PUNCTUATION = arrays.byte_lookup_table(string.punctuation)


def _normalize_obfuscation(word: str) -> str:
    return _REPEATED_LETTER_PATTERN.sub(r"\1", word.translate(_LEETSPEAK_TABLE))


# Maps normalized forms to lexicon words, including forms with one or all inner letters masked by *.
_OBFUSCATED_FORMS = {
    _normalize_obfuscation(form): word
    for words in LEXICONS.values()
    for word in words
    for form in (
        word,
        word[0] + "*" * (len(word) - 2) + word[-1],
        *(f"{word[:i]}*{word[i + 1 :]}" for i in range(1, len(word) - 1)),
    )
}


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.utf8_trim(pc.utf8_lower(words), string.punctuation + "¡¿«»“”„‘’…")


def _words_and_stems(words: pa.Array) -> pa.Array:
    """Concatenate the words with one block of stems per length in ``STEM_LENGTHS``."""
    stems = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
    return pa.concat_arrays([words, *stems])


def distinct_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct words and stems, after lowercasing and trimming punctuation."""
    words = EncodedWords.of(texts)
    terms = _words_and_stems(_normalize_words(words.vocabulary)).dictionary_encode()
    term_ids_by_word = terms.indices.to_numpy().reshape(len(STEM_LENGTHS) + 1, -1)
    pairs = np.sort(
        arrays.row_indices(words.bounds) << 32 | term_ids_by_word[:, words.codes],
        axis=None,
    )
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    offsets = np.searchsorted(pairs, np.arange(len(texts) + 1) << 32)
    return arrays.to_list_array(terms.dictionary.take(pairs & 0xFFFFFFFF), offsets)


def feature_matrix(texts: pa.Array, learned_weights: Mapping[str, float]) -> np.ndarray:
    """Compute a row of ``FEATURES`` per text using learned term weights. Empty texts get zeros."""
    words = EncodedWords.of(texts)
    normalized = _normalize_words(words.vocabulary)
    obfuscation_mask = pc.match_substring_regex(normalized, _OBFUSCATION_PATTERN)
    replacements = [
        _OBFUSCATED_FORMS.get(_normalize_obfuscation(word), word)
        for word in normalized.filter(obfuscation_mask).tolist()
    ]
    deobfuscated = pc.replace_with_mask(
        normalized, obfuscation_mask, pa.array(replacements, pa.string())
    )

    def match_terms(terms: list[str]) -> np.ndarray:
        return arrays.to_numpy_mask(
            pc.is_in(deobfuscated, pa.array(terms, pa.string()))
        )[words.codes]

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return arrays.count_true_per_row(mask, words.bounds)

    term_indices = pc.index_in(
        _words_and_stems(deobfuscated), pa.array(list(learned_weights), pa.string())
    ).fill_null(-1)
    term_weights = np.array([*learned_weights.values(), 0.0])[term_indices.to_numpy()]
    word_weights = term_weights.reshape(len(STEM_LENGTHS) + 1, -1).max(0)[words.codes]
    evidence = arrays.reduce_rows(np.add, word_weights, words.bounds)
    hits = {
        name: match_terms([*terms, *(f"{w}s" for w in terms)])
        for name, terms in LEXICONS.items()
    }
    hits["learned"] = word_weights > 0
    hits["any"] = is_abusive = np.logical_or.reduce(list(hits.values()))
    is_second_person = match_terms(SECOND_PERSON)
    is_obfuscated = arrays.to_numpy_mask(obfuscation_mask)[words.codes]
    data, byte_offsets = arrays.to_byte_buffer(texts)
    word_count = np.diff(words.bounds) + PADDING_WORDS
    byte_count = np.diff(byte_offsets) + PADDING_BYTES

    features = {
        **{f"{name}_hits": count_per_text(mask) for name, mask in hits.items()},
        **{
            f"{name}_density": count_per_text(mask) / word_count
            for name, mask in hits.items()
        },
        "learned_evidence": evidence,
        "learned_evidence_density": evidence / word_count,
        "strongest_learned_term": arrays.reduce_rows(
            np.maximum, word_weights, words.bounds
        ),
        "second_person_density": count_per_text(is_second_person) / word_count,
        "second_person_proximity": _proximity(
            is_abusive, is_second_person, words.bounds
        ),
        "capital_rate": arrays.count_true_per_row(_CAPITAL[data], byte_offsets)
        / byte_count,
        "punctuation_rate": arrays.count_true_per_row(_PUNCTUATION[data], byte_offsets)
        / byte_count,
        "exclamation_rate": arrays.count_true_per_row(data == ord("!"), byte_offsets)
        / word_count,
        "obfuscation_rate": count_per_text(is_obfuscated) / word_count,
        "obfuscated_hits": count_per_text(is_obfuscated & is_abusive),
        "log_words": np.log1p(np.diff(words.bounds)),
    }
    return np.column_stack([features[name] for name in FEATURES])


def _proximity(
    is_abusive: np.ndarray, is_second_person: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return each text's inverse minimum distance between an abusive and a second-person word.

    Distance is measured in words. Texts that lack either kind of word get 0.
    """
    positions = np.flatnonzero(is_abusive | is_second_person)
    text_indices = np.searchsorted(offsets, positions, side="right") - 1
    is_mixed_pair = (np.diff(text_indices) == 0) & np.diff(is_second_person[positions])
    proximity = np.zeros(len(offsets) - 1)
    np.maximum.at(
        proximity,
        text_indices[1:][is_mixed_pair],
        1 / np.diff(positions)[is_mixed_pair],
    )
    return proximity
