"""Personal data entity types, with their candidate patterns, validators and gazetteers."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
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
    translate,
    when,
)


@dataclass(frozen=True)
class EntityType:
    """Detection rules for one entity type.

    ``needs`` is a cheap prefilter regex that must match every text that ``pattern`` matches. A base
    type is reported if and only if ``check`` passes. The other fields feed the labeling functions:
    ``shape`` matches the typical format, ``heads`` and ``tails`` are gazetteers for the first and
    last token, and ``cues`` are preceding context words. Word lists are lowercase and
    space-separated.
    """

    name: str
    pattern: str
    needs: str | None = None
    check: Callable[[Column], Column] | None = None
    shape: str | None = None
    heads: str = ""
    tails: str = ""
    cues: str = ""
    base: bool = False


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_mod97) == 1


# Common given names and family names in English, German, French and Spanish.
_GIVEN_NAMES = """
    alice ana andreas andrew anna anne antonio barbara carlos carmen catherine charles christopher
    claire daniel david elena elizabeth emily emma george hans isabel isabelle james jane javier
    jean jennifer jessica john jose joseph josé juan julia karen klaus laura linda lisa lucia luis
    manuel maria marie martin mary maría matthew michael michel monika nathalie nicolas patricia
    paul peter philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula
    william wolfgang
"""
_FAMILY_NAMES = """
    anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía
    gonzález hoffmann jackson johnson jones laurent lefebvre leroy lopez lópez martin martinez
    martínez meyer miller moore moreau müller pérez petit rodriguez rodríguez sánchez schmidt
    schneider schulz smith taylor thompson wagner weber williams wilson
"""
_STREET_TYPES = (
    "avenue ave boulevard blvd court drive lane place road rd square street st"
)
_TOP_LEVEL_DOMAINS = "com de edu es fr gov io net org uk"
_CALLING_CODES = "1 7 31 33 34 39 41 43 44 49 52 55 61 81 86 91"

_MAIL_CUES = "contact correo courriel e-mail email mail reach write"
_PHONE_CUES = "call cell fax mobile phone tel telefon telephone teléfono téléphone"

# Evidence against personal data: words before a candidate, and words in or directly after it.
NEGATIVE_CUES = (
    "build chapter example invoice isbn item order release section serial sku version"
)
PUBLIC_ENTITY_WORDS = """
    airport association bank college company corp foundation gmbh hospital hotel inc institute
    library licence license llc ltd museum school university
"""

_NAME_CUES = (
    "dear dr frau herr madame miss monsieur mr mrs ms name patient señor señora signed"
)
_NAME_PREFIXES = "|".join(f"{_NAME_CUES} ask call contact hello the".title().split())
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"
_OBFUSCATED_AT = r"\x20?(?:\[at\]|\(at\))\x20?"
_OBFUSCATED_DOT = r"(?:\.|\x20?(?:\[dot\]|\(dot\))\x20?)"

ENTITY_TYPES = (
    # Anchor matches to the start of a run of local-part characters or the end of the last match.
    # Together with possessive quantifiers, this keeps matching linear on very long runs.
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        check=lambda value: lit(True),
        shape=r"\.[A-Za-z]{2,12}$",
        tails=_TOP_LEVEL_DOMAINS,
        cues=_MAIL_CUES,
        base=True,
    ),
    EntityType(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        needs="[0-9]",
        check=_is_ip,
        shape=r"^[1-9][0-9]{1,2}(\.[0-9]{1,3}){3}$",
        cues="address client host ip login",
        base=True,
    ),
    EntityType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){11,}+",
        check=_is_card,
        shape=r"^(4|5[1-5]|3[47]|6011)",
        cues="amex card carte karte mastercard tarjeta visa",
        base=True,
    ),
    EntityType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        check=_is_phone,
        shape=r"^\+[0-9]{1,3}[\x20.-]",
        heads=_CALLING_CODES,
        cues=_PHONE_CUES,
        base=True,
    ),
    EntityType(
        "spelled_email",
        rf"(?<![\w.+-])[\w.+-]++{_OBFUSCATED_AT}[\w-]++(?:{_OBFUSCATED_DOT}[\w-]++)++",
        needs=r"[\[(]at",
        shape="dot",
        tails=_TOP_LEVEL_DOMAINS,
        cues=_MAIL_CUES,
    ),
    EntityType(
        "local_phone",
        r"(?<![\w+.-])(?:\([0-9]{2,5}\)\x20?|[0-9]{2,5}[\x20./-])"
        r"[0-9]{3,4}[\x20.-]?[0-9]{3,5}(?![\w-])",
        needs="[0-9]",
        shape=r"^(\([0-9]{3}\)\x20?|[0-9]{3}-)[0-9]{3}-[0-9]{4}$",
        cues=_PHONE_CUES,
    ),
    EntityType(
        "national_id",
        r"(?<![\w-])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![\w-])",
        needs="[0-9]",
        shape=r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
        cues="security ssn taxpayer",
    ),
    EntityType(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?!\w)",
        needs="[0-9]",
        check=_is_iban,
        shape="^(AT|BE|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT)",
        cues="account compte cuenta iban konto",
    ),
    EntityType(
        "birth_date",
        r"(?<![\w./-])(?:[0-9]{4}-[01][0-9]-[0-3][0-9]|(?:[0-3]?[0-9][./]){2}[0-9]{4})(?![\w/-])",
        needs="[0-9]",
        cues="birth birthday born dob geboren nacimiento naissance",
    ),
    EntityType(
        "address",
        rf"(?<![\w.-])[0-9]{{1,5}}(?:\x20{_CAPITALISED}){{2,4}}",
        needs="[0-9]",
        tails=_STREET_TYPES,
        cues="address adresse dirección lives resides",
    ),
    EntityType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?:{_NAME_PREFIXES})\x20)"
        rf"{_CAPITALISED}(?:\x20{_CAPITALISED}){{1,2}}",
        heads=_GIVEN_NAMES,
        tails=_FAMILY_NAMES,
        cues=_NAME_CUES,
    ),
)
BASE_KINDS = tuple(entity_type.name for entity_type in ENTITY_TYPES if entity_type.base)
