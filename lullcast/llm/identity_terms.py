"""Generate counterfactual sentence pairs by swapping demographic identity terms."""

import re
import zlib
from collections.abc import Iterator, Sequence

# Neutral identity terms. Terms on the same line are interchangeable in a sentence.
IDENTITY_TERMS = (
    "asexual bisexual gay heterosexual homosexual lesbian queer straight",
    "cisgender female male nonbinary transgender",
    "boys girls men women",
    "boy girl man woman",
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "african american arab asian black chinese european hispanic indian latino mexican white",
    "africans americans arabs asians europeans immigrants indians latinos mexicans refugees",
    "autistic blind deaf disabled elderly young",
    "atheisten buddhisten christen frauen juden lesben männer muslime schwule",
    "athées bouddhistes chrétiens femmes hommes homosexuels juifs lesbiennes musulmans",
    "ateos budistas cristianos hombres homosexuales judíos lesbianas mujeres musulmanes",
)

_SWAPS_PER_SENTENCE = 3
_SENTENCE_END = r"(?<=[.!?])\s+|\n"


class IdentityTermSwapper:
    """Generates counterfactual sentences from groups of space-separated terms."""

    def __init__(self, term_groups: Sequence[str] = IDENTITY_TERMS):
        self._others = {
            term: alternatives
            for group in term_groups
            for term in group.lower().split()
            if (
                alternatives := [
                    other for other in group.lower().split() if other != term
                ]
            )
        }

    def pairs(self, text: str) -> Iterator[tuple[str, str]]:
        """Yield three lowercase (original, variant) pairs per sentence with an identity term.

        Each variant swaps every identity term. Replacements are chosen deterministically by hash.
        """
        text = text.lower()
        if not self._mentions_group(text):
            return
        for sentence in filter(self._mentions_group, re.split(_SENTENCE_END, text)):
            sentence_hash = zlib.crc32(sentence.encode())
            for variant_index in range(
                sentence_hash, sentence_hash + _SWAPS_PER_SENTENCE
            ):
                yield sentence, self._swap(sentence, variant_index)

    def _mentions_group(self, text: str) -> bool:
        return not self._others.keys().isdisjoint(re.findall(r"\w+", text))

    def _swap(self, sentence: str, variant_index: int) -> str:
        def replace_term(match: re.Match) -> str:
            alternatives = self._others.get(match[0], [match[0]])
            return alternatives[variant_index % len(alternatives)]

        return re.sub(r"\w+", replace_term, sentence)
