"""English words to stems: irregular forms and Latin plurals to their lemma, then suffixes by word regions.

A suffix is only taken off where enough of the word stands before it.  Region 1 of a word begins after the first
consonant that follows a vowel, region 2 after the next such place within region 1.  So ``station`` keeps its ending,
while ``dilation`` and ``dilated`` meet in one stem.
"""

from __future__ import annotations

import re
from functools import lru_cache

#: Irregular forms, and the word each belongs to.
IRREGULAR = dict(pair.split(":") for pair in """
swollen:swell swelled:swell bled:bleed felt:feel fallen:fall fell:fall given:give gave:give taken:take took:take
shown:show seen:see known:know knew:know grown:grow grew:grow broken:break broke:break woken:wake woke:wake eaten:eat
drawn:draw drew:draw worn:wear wore:wear held:hold kept:keep left:leave lost:lose found:find begun:begin began:begin
risen:rise rose:rise went:go gone:go done:do said:say made:make came:come became:become ran:run sat:sit stood:stand
spoke:speak spoken:speak written:write wrote:write slept:sleep brought:bring thought:think caught:catch
dying:die died:die dies:die lying:lie tying:tie overdoses:overdose
axes:axis feet:foot teeth:tooth men:man women:woman children:child lives:life halves:half calves:calf leaves:leave
bacteria:bacterium data:datum criteria:criterion atria:atrium septa:septum ova:ovum diverticula:diverticulum
vertebrae:vertebra fistulae:fistula bullae:bulla thrombi:thrombus emboli:embolus bronchi:bronchus nuclei:nucleus
apices:apex cortices:cortex indices:index cervices:cervix calices:calix
""".split())

#: Words whose ending only looks like a suffix.
WHOLE = frozenset("""
department apartment compartment basement ligament filament segment element ointment
during evening morning nothing something everything anything wedding ceiling hundred naked sacred
species series diabetes herpes rabies scabies caries pubes lens always perhaps thus plus
""".split())

_VOWEL = "aeiouy"
_REGION = re.compile(f"[{_VOWEL}][^{_VOWEL}]")
_HAS_VOWEL = re.compile(f"[{_VOWEL}]")
_SHORT_END = re.compile(f"(?:^|[^{_VOWEL}])[{_VOWEL}][^{_VOWEL}wxY]$|^[{_VOWEL}][^{_VOWEL}]$")
_DOUBLE = re.compile(r"([bdfgmnprt])\1$")

#: Plurals of Greek nouns in -sis; doses, poses, closes, cheeses and cases are none.
_SIS = re.compile("(?:[a-z]{3}(?<!p)(?<!cl)os|(?<!e)es|lys|stas)es$")

#: Endings of derived words in region 1, and what they become.
DERIVED = dict(pair.split(":") for pair in """
ization:ize ification:ifi ational:ate fulness:ful ousness:ous iveness:ive tional:tion biliti:ble lessli:less entli:ent ation:ate alism:al
aliti:al ousli:ous iviti:ive fulli:ful enci:ence anci:ance abli:able izer:ize ator:ate alli:al bli:ble icate:ic iciti:ic ical:ic
alize:al ness: ful:
""".split())
_DERIVED = sorted(DERIVED, key=len, reverse=True)

#: Endings that go where they lie in region 2.
REMOVED = sorted("al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize".split(), key=len, reverse=True)

#: Nouns in -duction whose verb ends in -duce (conduct and deduct keep their t).
_PRODUCED = re.compile("^(re|pro|intro|in|trans)duction$")


def _regions(word: str) -> tuple[int, int]:
    first = _REGION.search(word)
    start = first.end() if first else len(word)
    second = _REGION.search(word, start)
    return start, second.end() if second else len(word)


def _singular(word: str) -> str:
    if _SIS.search(word):
        return word[:-2] + "is"
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if word.endswith("s") and not word.endswith(("us", "ss", "is")) and _HAS_VOWEL.search(word[:-2]):
        return word[:-1]
    return word


def _verb(word: str) -> str:
    """Take off -ed and -ing."""
    start, _ = _regions(word)
    if word.endswith(("eed", "eedly")):
        return word[:word.rindex("eed") + 2] if word.rindex("eed") >= start else word
    ending = next((e for e in ("ingly", "edly", "ing", "ed") if word.endswith(e)), None)
    if ending is None or not _HAS_VOWEL.search(word[:-len(ending)]):
        return word
    base = word[:-len(ending)]
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if _DOUBLE.search(base):
        return base[:-1]
    return base + "e" if _regions(base)[0] >= len(base) and _SHORT_END.search(base) else base


@lru_cache(maxsize=200_000)
def stem(word: str) -> str:
    """The stem of one lower-case English word; words of up to three letters stay as they are."""
    word = IRREGULAR.get(word, word)
    if len(word) <= 3 or word in WHOLE:
        return word
    word = _singular(word)
    if word in WHOLE:
        return word
    word = _PRODUCED.sub(r"\1duce", word)
    word = _verb(word)
    if word.endswith("ment") and len(word) - 4 >= max(4, _regions(word)[0]):
        word = word[:-4]
    if len(word) > 2 and word[-1] == "y" and word[-2] not in _VOWEL:
        word = word[:-1] + "i"
    start, second = _regions(word)
    ending = next((e for e in _DERIVED if word.endswith(e)), None)
    if ending is not None:
        if len(word) - len(ending) >= start:
            word = word[:-len(ending)] + DERIVED[ending]
    elif word.endswith("li") and len(word) - 2 >= start and word[-3] in "cdeghkmnrt":
        word = word[:-2]
    start, second = _regions(word)
    ending = next((e for e in REMOVED if word.endswith(e)), None)
    if ending is not None:
        if len(word) - len(ending) >= second:
            word = word[:-len(ending)]
    elif word.endswith(("sion", "tion")) and len(word) - 3 >= second:
        word = word[:-3]
    start, second = _regions(word)
    if word.endswith("e") and (len(word) > second or len(word) > start and not _SHORT_END.search(word[:-1])):
        word = word[:-1]
    elif word.endswith("ll") and len(word) > second:
        word = word[:-1]
    return word
