"""PII detection rules: regexes that generate candidate spans, and labeling functions that vote on them.

All quantifiers are possessive or bounded, and matches begin only at the start of a character run, so matching takes
linear time and constant stack space on any input.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    reverse,
    split,
    transform,
    when,
    zeroifnull,
)

# Common given names and surnames in English, German, French and Spanish.
_GIVEN_NAMES = (
    "alice ana andreas anna anne antonio barbara carlos carmen catherine charles claire daniel david elizabeth emily "
    "emma françois hans isabel james jane javier jean jennifer jessica john jose josé joseph juan julia jürgen karen "
    "klaus laura linda lucas luis manuel maria maría marie mary michael michel monika nicolas patricia paul peter "
    "pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang"
)
_SURNAMES = (
    "anderson becker bernard brown davis doe dubois durand fernández fischer garcia garcía gonzález hoffmann johnson "
    "jones lefebvre leroy lopez lópez martin martinez martínez meyer miller moore moreau müller pérez petit rodriguez "
    "rodríguez sánchez schmidt schneider schulz smith taylor wagner weber williams wilson"
)
# Words that precede a person's name, and words that indicate a capitalized phrase is not a person.
_HONORIFICS = "mr mrs ms miss dr prof herr frau mme monsieur madame sr sra señor señora"
_NAME_CUES = (
    "dear hello hi contact regards sincerely signed name patient customer author"
)
_NON_PERSON_WORDS = (
    "airport apache avenue bank college company corporation foundation general hospital inc institute licence license "
    "limited museum public road school states street united university version"
)
_STREET_TYPES = (
    "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Way Place Square"
)
_MAIL_PROVIDERS = (
    "gmail googlemail hotmail outlook yahoo icloud proton protonmail gmx aol orange"
)
_ROLE_MAILBOXES = "admin contact help hello info noreply no-reply office postmaster sales support webmaster"
_MAIL_CUES = "mail email e-mail correo courriel contact write reach from"
_PHONE_CUES = (
    "phone tel telephone téléphone telefon teléfono mobile cell call fax reach"
)
# Context words indicating that the number or name after them is not PII.
_NON_PII_NUMBER_CUES = "version release build isbn order invoice serial part model sku tracking ref reference section"

_NEVER_MATCH = "(?!)"


def _alternation_pattern(words: str) -> str:
    return "(?:" + "|".join(words.split()) + ")"


def _whole_word_pattern(words: str) -> str:
    return rf"(?iu)(?<!\p{{L}}){_alternation_pattern(words)}(?!\p{{L}})"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_valid_phone_number(value: Column) -> Column:
    """Return false for an invalid length, true for North American format or a trunk prefix, and null otherwise."""
    has_known_format = value.rlike(
        r"^\(?[2-9]\d\d\)?[ .-]?[2-9]\d\d[.-]\d{4}$|^\(?0[1-9]"
    )
    return when(~length(_extract_digits(value)).between(9, 12), False).when(
        has_known_format, True
    )


def _passes_luhn(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return when(product > 9, product - 9).otherwise(product)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_term),
        lit(0),
        lambda acc, x: acc + x,
    )
    return when(
        length(_extract_digits(value)).between(16, 19), checksum % 10 == 0
    ).otherwise(False)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


@dataclass(frozen=True)
class PiiType:
    """Detection rules for one type of PII.

    ``valid`` validates a match, returning null if inconclusive. Valid matches of a ``base`` type are always
    reported. ``known`` and ``impersonal`` are gazetteer regexes that vote for and against a match, ``cues`` are context
    words that precede it, and ``needs`` is a cheap SQL prefilter that skips the regex search for most texts.
    """

    name: str
    pattern: str
    needs: str
    valid: Callable[[Column], Column]
    cues: str
    known: str = _NEVER_MATCH
    impersonal: str = _NEVER_MATCH
    base: bool = False


PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
        valid=lambda value: lit(True),
        cues=_MAIL_CUES,
        known=rf"(?i)@{_alternation_pattern(_MAIL_PROVIDERS)}\.|^{_alternation_pattern(_GIVEN_NAMES)}",
        impersonal=rf"(?i)^{_alternation_pattern(_ROLE_MAILBOXES)}@",
        base=True,
    ),
    PiiType(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs="has_digit",
        valid=_is_ip_address,
        cues="ip address host client from login",
        impersonal=r"^(?:0|10|127|255|192\.168)\.",
        base=True,
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        needs="has_digit",
        valid=_passes_luhn,
        cues="card visa mastercard amex credit karte carte tarjeta",
        known=r"^(?:4|5[1-5]|3[47]|6011).{14}",
        base=True,
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        needs="contains(text, '+')",
        valid=lambda value: length(_extract_digits(value)).between(8, 15),
        cues=_PHONE_CUES,
        known=r"^\+(?:1|33|34|39|41|43|44|49|52|61|81|86|91)",
        base=True,
    ),
    PiiType(
        "local_phone",
        r"(?=[(0-9])(?<![\w+.)-])(?<![0-9)] )(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])"
        r"(?:[0-9]{2,4}[ .-]){1,3}[0-9]{2,4}(?![\w-]|\.[0-9])",
        needs="has_digit",
        valid=_is_valid_phone_number,
        cues=_PHONE_CUES,
        known=r"^\([2-9][0-8]\d\)",
        impersonal=r"^\(?8(?:00|33|44|55|66|77|88)\D",
    ),
    PiiType(
        "national_id",
        r"[0-9](?<![\w-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        needs="has_digit",
        valid=lambda value: ~value.rlike(r"^(?:000|666|9)|-00-|-0000$"),
        cues="ssn social security taxpayer",
    ),
    PiiType(
        "iban",
        r"[A-Z](?<!\w[A-Z])[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
        needs="has_digit",
        valid=_passes_mod_97,
        cues="iban account konto compte cuenta transfer",
        known="^"
        + _alternation_pattern("AT BE CH DE DK ES FI FR GB IE IT LU NL NO PL PT SE"),
    ),
    PiiType(
        "birth_date",
        r"(?=[0-9])(?<![\w./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})(?![\w/-])",
        needs="has_digit",
        valid=lambda value: value.rlike(
            r"^(?:19|20)\d\d-[01]\d-[0-3]\d$|^[0-3]?\d.[0-3]?\d.(?:19|20)\d\d$"
        ),
        cues="born birth birthday dob geboren né née nacido nacida",
    ),
    PiiType(
        "address",
        rf"[0-9](?<![\w.-][0-9])[0-9]{{0,4}} (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}{_alternation_pattern(_STREET_TYPES)}(?!\p{{L}})",
        needs="has_digit",
        valid=lambda value: ~value.startswith("0"),
        cues="lives living resides address ship deliver home",
        known=r" (?:Street|Avenue|Road|Boulevard|Lane)$",
    ),
    PiiType(
        "name",
        rf"(?=\p{{Lu}}\p{{Ll}}++ \p{{Lu}})(?<!\p{{L}})(?!(?iu:{_alternation_pattern(f'{_HONORIFICS} {_NAME_CUES} the')}) )"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\.)?(?: \p{Lu}\p{Ll}++){1,2}",
        needs="true",
        valid=lambda value: when(value.rlike(r" \p{Lu}\. "), True),
        cues=f"{_HONORIFICS} {_NAME_CUES}",
        known=rf"(?iu)^{_alternation_pattern(_GIVEN_NAMES)} ",
        impersonal=_whole_word_pattern(_NON_PERSON_WORDS),
    ),
)

LABELING_FUNCTIONS = (
    "regex",
    "gazetteer_known",
    "gazetteer_surname",
    "gazetteer_impersonal",
    "context_cue",
    "context_other",
)


def votes(pii_type: PiiType, left_context: Column, value: Column) -> Column:
    """Return one vote on a match per entry in ``LABELING_FUNCTIONS``: 1 for PII, -1 for not PII, 0 to abstain."""

    def vote_if(condition: Column, label: int) -> Column:
        return when(condition, label).otherwise(0)

    def preceded_by(words: str, max_words_between: int) -> Column:
        return left_context.rlike(
            _whole_word_pattern(words)
            + rf"(?:[ :]+\p{{L}}+){{0,{max_words_between}}}[^\p{{L}}\p{{N}}]{{0,3}}$"
        )

    return array(
        zeroifnull(2 * pii_type.valid(value).cast("int") - 1),
        vote_if(value.rlike(pii_type.known), 1),
        vote_if(value.rlike(_whole_word_pattern(_SURNAMES)), 1),
        vote_if(value.rlike(pii_type.impersonal), -1),
        vote_if(preceded_by(pii_type.cues, 2), 1),
        vote_if(preceded_by(_NON_PII_NUMBER_CUES, 1), -1),
    )
