"""Stop words and light stemmers.

A light stemmer removes only the regular endings of number, gender, case and tense. It finds
"ferries" for "ferry" but not "went" for "go", and it rarely conflates unrelated words.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Language:
    """The rules of one language, usable both on a query word and on a column of words.

    Attributes:
        stop_words: Lower-case words that are never terms.
        accented: Letters that fold to the letter in the same place of ``plain``.
        steps: Regular expressions that are tried in turn. One that matches the whole word replaces
            it by its first group and the ending given for it, which is at most one letter.
        exceptions: The stems of the words that the steps would get wrong.
    """

    stop_words: frozenset[str]
    steps: Mapping[str, str]
    accented: str = ""
    plain: str = ""
    exceptions: Mapping[str, str] = field(default_factory=dict)

    def stem(self, word: str) -> str:
        if word in self.exceptions:
            return self.exceptions[word]
        word = word.translate(str.maketrans(self.accented, self.plain))
        for step, ending in self.steps.items():
            word = re.sub(f"^{step}$", rf"\1{ending}", word)
        return word

    def stem_column(self, word: Column) -> Column:
        stem = F.translate(word, self.accented, self.plain) if self.accented else word
        for step, ending in self.steps.items():
            stem = F.regexp_replace(stem, f"^{step}$", f"$1{ending}")
        if not self.exceptions:
            return stem
        listed = F.str_to_map(F.lit(",".join(map(":".join, self.exceptions.items()))))
        return F.coalesce(F.try_element_at(listed, word), stem)

    def beginnings(self, stem: str) -> list[str]:
        """Regular expressions, one of which starts every word with this stem, accented or not."""
        folds = list(zip(self.accented, self.plain))
        may_be_added = len(stem) > 1 and stem[-1] in self.steps.values()
        variants = [
            letter + "".join(accented for accented, plain in folds if plain == letter)
            for letter in (stem[:-1] if may_be_added else stem)
        ]
        regular = "".join(
            f"[{letters}]" if len(letters) > 1 else letters for letters in variants
        )
        return [
            regular,
            *(word for word in self.exceptions if self.exceptions[word] == stem),
        ]


def _parse_stem_groups(text: str) -> dict[str, str]:
    """Each word of some comma-separated families, with the first of its family as its stem."""
    return {
        word: family.split()[0] for family in text.split(",") for word in family.split()
    }


def _suffix_removal_rules(*steps: str) -> dict[str, str]:
    return dict.fromkeys(steps, "")


def _words(text: str) -> frozenset[str]:
    return frozenset(text.split())


_DOUBLED_CONSONANT = r"(..+([b-df-hj-np-tv-z]))\2"
# One syllable that ends in a single consonant. Here a final e makes another word: car and care.
_SHORT_SYLLABLE = r"(?:qu|[^aeiou])*[aeiouy][^aeiouwxy]"

LANGUAGES = {
    "english": Language(
        stop_words=_words(
            """a an and are as at be been but by for from if in into is it its no not of on or such
            that the their then there these they this those to was were will with"""
        ),
        steps={
            r"(.*[aeiouy].*[^siu]|.{2,}[aeo])s": "",
            r"(.[iouy]e|.*[aeiou].*[^c]ee)d": "",
            rf"({_SHORT_SYLLABLE})(?:ed|ing)": "e",
            r"(.{2,}([bdgmnprt]))\2(?:ed|ing)": "",
            r"(.*[aeiouy].*)(?:(?<!e)ed|ing)": "",
            r"(.+[^aeiou])y": "i",
            rf"((?!{_SHORT_SYLLABLE}e$).{{3,}})e": "",
            r"(.*[aeiou][^aeiou]+[aeiou]l)l": "",
        },
        exceptions=_parse_stem_groups(
            """news, series, species, always, evening evenings, morning mornings, go goes, do does,
            die dying, lie lying, tie tying, fre freed, sky skies, ski skis, owe owed owing,
            bus buses, gas gases, lens lenses, bias biases biased"""
        ),
    ),
    "french": Language(
        stop_words=_words(
            """à au aux avec c ce ces cette d dans de des du elle en est et il ils j je l la le les
            leur lui m mais n ne nous on ou par pas pour qu que qui s sa se ses son sont sur t un
            une vous y"""
        ),
        accented="àâçèéêëîïôùûü",
        plain="aaceeeeiiouuu",
        steps=_suffix_removal_rules(
            r"(.{3,})[sx]",
            r"(..+[^e]a)(?:u|le?)",
            r"(.{3,}?)(?:aient|ait|ant|er|ez|ee|e)",
            _DOUBLED_CONSONANT,
        ),
    ),
    "german": Language(
        stop_words=_words(
            """aber als am an auch auf aus bei das dass dem den der des die ein eine einem einen
            einer eines er es für hat im in ist mit nach nicht oder sich sie sind und von war wie
            wird zu zum zur"""
        ),
        accented="äöü",
        plain="aou",
        steps=_suffix_removal_rules(
            r"(.{3,}?)(?:ern|em|en|er|es|e|(?<=[bdfghklmnrt])s)",
            r"(.{3,}?)(?:est|en|er|(?<=[bdfghklmnt])st)",
        ),
    ),
    "spanish": Language(
        stop_words=_words(
            """a al como con de del el en es esta este la las le les lo los más ni no o para pero
            por que se sin sobre son su sus un una unas unos y ya"""
        ),
        accented="áéíóúü",
        plain="aeiouu",
        steps={
            r"(.{3,}?)(?:[ai]d[ao]s?|ando|iendo|[aeo]s|[aeo])": "",
            r"(.{3,})[aei]r": "",
            r"(.{2,})z": "c",
        },
    ),
}
