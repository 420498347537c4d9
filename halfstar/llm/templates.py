"""Normalize text to a template: its words, with placeholders for numbers, units and names."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

LETTER = r"[\p{L}\p{M}&&[^\u3040-\u9fff]]"

# A run of letters, a number, or a single currency sign, percent sign, degree sign or ideograph.
WORD = LETTER + r"+|[0-9]+(?:[.,][0-9]+)*+|[%°\p{Sc}\p{N}\u3040-\u9fff]"

SENTENCE_END = r"""[\r\n。？！]|[.?!:;]["'”’)]*+(?:\s|\z)"""

NUMBER = "<number>"
UNIT = "<unit>"
NAME = "<name>"
PRONOUN = "<pronoun>"

# English pronouns that may change when a name is substituted.
PRONOUN_WORDS = "he him his himself she her hers herself".split()

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen half quarter quarters thirds twice thrice
""".split()

FRACTION_SIGNS = "½¼¾"
CURRENCY_SIGNS = "$€£¥"

# Units of length, mass, volume, time, speed, currency, percentage and angle.
UNIT_WORDS = """
    mm cm m km millimeters centimeter centimeters meter meters metre metres kilometer kilometers
    kilometre kilometres inch inches foot feet ft yard yards mile miles
    mg g kg gram grams kilogram kilograms ton tons ounce ounces oz pound pounds lb lbs
    ml liter liters litre litres gallon gallons cup cups pint pints
    second seconds minute minutes hour hours day days week weeks month months year years
    mph kph $ € £ ¥ cent cents dollar dollars euro euros yen % percent ° degree degrees
""".split()

# Common sentence starters that are not names. Any other capitalised word is treated as a name.
SENTENCE_START_WORDS = """
    a after all also an and any are as at because before but by calculate can choose compute
    consider determine did do does during each every explain find for from given here how however
    i if in is it its let my no not now of on or our since so solve some suppose that the their
    then there these they this those to today was we were what when where which while who why with
    write yesterday you your
""".split()


def _alternation_regex(words: list[str]) -> str:
    """Build a regex matching any of ``words``. A prefix lookahead rejects most non-matches early."""
    prefix_pattern = "".join(
        f"[{''.join(sorted(set(letters)))}]" for letters in zip(*words)
    )
    return f"(?i:(?={prefix_pattern})(?:{'|'.join(words)}))(?!{LETTER})"


# Match a number as one token: 1,200.5, 3/4, 1 1/2, 9:30, 3rd, 2 million, two hundred and five.
_DIGITS = (
    f"[0-9]++(?:[.,:][0-9]++)*+(?:(?: [0-9]++)?/[0-9]++|(?:st|nd|rd|th)(?!{LETTER}))?"
)
_SPELLED_NUMBER = f"(?:{_alternation_regex(NUMBER_WORDS)}|[{FRACTION_SIGNS}])"
_NUMBER = f"(?:{_DIGITS}|{_SPELLED_NUMBER})(?:(?:[ -]|(?<=hundred|thousand) and ){_SPELLED_NUMBER})*+"

# Match a name of any length as one token: Ann, Mary Ann, Jean-Luc, Mr. O'Brien.
_CAPITALISED = r"(?:\p{Lu}['’])?\p{Lu}\p{Ll}"
_NON_NAME_WORD = _alternation_regex(SENTENCE_START_WORDS + NUMBER_WORDS + PRONOUN_WORDS)
_NAME_PART = f"(?={_CAPITALISED})(?!{_NON_NAME_WORD}){_CAPITALISED}{LETTER}*+"
_NAME = rf"(?=\p{{Lu}})(?:(?:Mr|Mrs|Ms|Dr)\. )?{_NAME_PART}(?:[ -]{_NAME_PART})*+"

# Drop the possessive suffix so that "Tom's" is tokenized like "Miles'".
_PHRASE = f"({_NUMBER}|{_NAME}|{WORD})(?:['’]s(?!{LETTER}))?"

# Consuming trailing separators with each word avoids a failed match attempt at every separator.
_SEPARATORS = r"[ ,.\n]*+"


def tokenize_words(text: Column) -> Column:
    """Split text into lowercase words, ignoring punctuation and whitespace."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"({WORD}){_SEPARATORS}"), 1)


def split_sentences(text: Column) -> Column:
    """Return the space-joined :func:`tokenize_words` of each sentence or line that contains words."""
    sentences = F.transform(
        F.split(text, SENTENCE_END), lambda s: F.array_join(tokenize_words(s), " ")
    )
    return F.array_remove(sentences, "")


def tokenize_phrases(text: Column) -> Column:
    """Split text into words, preserving case and keeping each number or name as a single token.

    Currency signs are moved after their number to match the position of other units.
    """
    has_currency_sign = reduce(or_, map(text.contains, CURRENCY_SIGNS))
    normalized = F.when(
        has_currency_sign,
        F.regexp_replace(text, f"([{CURRENCY_SIGNS}]) ?({_NUMBER})", "$2 $1"),
    )
    return F.regexp_extract_all(
        normalized.otherwise(text), F.lit(_PHRASE + _SEPARATORS), 1
    )


def build_template(phrases: Column, values: Column) -> Column:
    """Map each token from :func:`tokenize_phrases` to a placeholder or its lowercase ``value``.

    A capitalised unit is treated as a name, as in "Miles runs", unless it follows a number.
    """

    def to_template_token(value: Column, index: Column) -> Column:
        is_capitalised = (phrases[index] != value) & phrases[index].rlike(
            rf"\A{_CAPITALISED}"
        )
        can_be_unit = ~is_capitalised | _is_number(F.get(values, index - 1))
        return (
            F.when(_is_number(value), NUMBER)
            .when(value.isin(UNIT_WORDS) & can_be_unit, UNIT)
            .when(value.isin(PRONOUN_WORDS), PRONOUN)
            .when(is_capitalised & ~value.isin(SENTENCE_START_WORDS), NAME)
            .otherwise(value)
        )

    return F.transform(values, to_template_token)


def is_slot(token: Column) -> Column:
    """Check whether a token is a value placeholder. Pronouns are not, as they only reflect a name."""
    return token.isin(NUMBER, UNIT, NAME)


def _is_number(value: Column) -> Column:
    is_compound = (value.contains(" ") | value.contains("-")) & value.rlike(
        rf"\A{_SPELLED_NUMBER}"
    )
    return ((value < ":") & (value >= "0")) | value.isin(NUMBER_WORDS) | is_compound
