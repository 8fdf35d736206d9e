"""Tokenising and term normalisation as Spark column expressions.

Tokens are maximal runs of Unicode letters of the lower-cased text, 2 to 15
characters long, then longer than 3 characters and not a stop word.  All of it is
one JVM expression over the text column (``regexp_extract_all`` + ``filter``),
so it stays inside whole-stage code generation with no Python in the task.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words of the gensim topic-modelling toolkit (337 words, its own order).
STOP_WORDS: list[str] = """
all six just less being indeed over move anyway four not own through using fify where mill only find before one
whose system how somewhere much thick show had enough should to must whom seeming yourselves under ours two has
might thereafter latterly do them his around than get very de none cannot every un they front during thus now him
nor name regarding several hereafter did always who didn whither this someone either each become thereupon sometime
side towards therein twelve because often ten our doing km eg some back used up go namely computer are further
beyond ourselves yet out even will what still for bottom mine since please forty per its everything behind does
various above between it neither seemed ever across she somehow be we full never sixty however here otherwise were
whereupon nowhere although found alone re along quite fifteen by both about last would anything via many could
thence put against keep etc amount became ltd hence onto or con among already co afterwards formerly within seems
into others while whatever except down hers everyone done least another whoever moreover couldnt throughout anyhow
yourself three from her few together top there due been next anyone eleven cry call therefore interest then thru
themselves hundred really sincere empty more himself elsewhere mostly on fire am becoming hereby amongst else part
everywhere too kg herself former those he me myself made twenty these was bill cant us until besides nevertheless
below anywhere nine can whether of your toward my say something and whereafter whenever give almost wherever is
describe beforehand herein doesn an as itself at have in seem whence ie any fill again hasnt inc thereby thin no
perhaps latter meanwhile when detail same wherein beside also that other take which becomes you if nobody unless
whereas see though may after upon most hereupon eight but serious nothing such why off a don whereby third i whole
noone sometimes well amoungst yours their rather without so five the first with make once
""".split()

LETTER_RUN = r"(\p{L}+)"
MIN_TOKEN_CHARS = 2
MAX_TOKEN_CHARS = 15
MIN_KEPT_CHARS = 4


def letter_runs(text: str | Column) -> Column:
    """Maximal runs of Unicode letters of the lower-cased text, in text order."""
    t = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(t), F.lit(LETTER_RUN), 1)


def tokens(text: str | Column, stop_words: list[str] | None = None) -> Column:
    """Word tokens of ``text``: letter runs of 2..15 characters, longer than 3, not stop words.

    A null text gives an empty list.
    """
    stops = F.array(*[F.lit(w) for w in (STOP_WORDS if stop_words is None else stop_words)])

    def keep(tok: Column) -> Column:
        n = F.length(tok)
        return (n >= MIN_TOKEN_CHARS) & (n <= MAX_TOKEN_CHARS) & (n >= MIN_KEPT_CHARS) & ~F.array_contains(stops, tok)

    return F.coalesce(F.filter(letter_runs(text), keep), F.array().cast("array<string>"))
