"""Detect personal data (PII) in text using built-in Spark string functions.

A *mention* is one match of the combined regex. It has one part, or two for a full name. Each part
has a `cue`, a preserved prefix such as a title or country code, and the `written` value to replace.
"""

from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender, used both to detect names and as surrogate values.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Amanda Angela Anna Ashley Barbara Camille Carmen Catherine Claire Claudia Deborah"
        " Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen"
        " Laura Linda Lisa Lucía Margaret Maria Marie Mary Melissa Michelle Monika Nancy Nathalie"
        " Olivia Patricia Petra Rachel Rebecca Sabine Sandra Sarah Sophie Stephanie Susan Ursula"
    ).split(),
    ("Latin", "male"): (
        "Ahmed Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Edward"
        " François George Hans Henry Jacques James Jason Javier John José Joseph Joshua Juan Jürgen"
        " Kenneth Kevin Klaus Louis Manuel Matthew Michael Miguel Mohammed Nicolas Paul Pedro Peter"
        " Philippe Pierre Richard Robert Ryan Stefan Stephen Steven Thomas William Wolfgang"
    ).split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    ("Cyrillic", "male"): (
        "Александр Алексей Андрей Дмитрий Иван Михаил Николай Павел Сергей"
    ).split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Βασιλική Γεωργία Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Honorifics in English, German, French, Spanish, Russian and Greek.
TITLES = {
    "female": "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа Κυρία".split(),
    "male": "Mr Herr Monsieur Señor Господин Κύριος".split(),
    "any": "Dr Prof".split(),
}

# Street suffixes: separate words in English, word endings in German.
STREET_WORDS = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St"
STREET_ENDINGS = "allee|gasse|strasse|straße"

# Maps masculine family name suffixes to their feminine forms.
GENDERED_ENDINGS = {"ов": "ова", "ев": "ева", "ин": "ина", "ский": "ская", "ος": "ου"}

# Identifier kinds whose spacing and punctuation are ignored when matching entities.
NUMBER_KINDS = ("card", "iban", "phone", "social_security")
SEPARATOR = "[^0-9A-Z]"


@dataclass(frozen=True)
class Format:
    """One format of an identifier `kind`, defined by Java regexes without capturing groups."""

    kind: str
    value: str
    cue: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9a-fA-F]"
_NUMBER_LABEL = r"(?i: number| no)?\.?:? "
# Country calling codes have one digit (1 or 7), three for the listed prefixes, and otherwise two.
_COUNTRY = r"(?:[17]|(?:2[1-689]|3[578]|42|5[09]|6[7-9]|8[0578]|9[679])\d|[2-9]\d)"
_PHONE_DIGITS = r"\(?\d(?:[ .()-]{0,2}\d){7,11}"

# Ordered by precedence: the first matching format is used.
FORMATS = (
    Format(
        "email",
        r"(?:\p{L}')?[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+"
        r"@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    ),
    # The user, password and host of a connection string.
    Format("secret", r"[\w.-]{1,64}:[^\s@/]{1,128}@[\w.-]*\w", "[a-z]{2,12}+://"),
    Format(
        "secret",
        r"""[^\s"',;]{5,}[^\s"',;.)]""",
        r"(?i:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)"
        r"""["']? ?(?:=|:(?= ?\S{0,64}\d)) ?["']?""",
    ),
    Format("secret", "[A-Z0-9]{16}", "A[KS]IA"),
    Format(
        "secret",
        r"[\w-]{19,}[A-Za-z0-9]",
        "AIza|gh[pousr]_|glpat-|sk-|sk_live_|xox[abps]-",
    ),
    Format("secret", r"[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}", "eyJ"),
    Format("iban", r"(?:FR|MC)\d\d(?: ?[A-Z0-9]{4}){5} ?[A-Z0-9]\d\d"),
    Format("iban", r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    Format("card", r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}"),
    Format("card", r"3[068]\d\d[ -]\d{6}[ -]\d{4}"),
    Format("social_security", r"\d{3}-\d\d-\d{4}"),
    Format(
        "social_security",
        r"\d{3} ?\d\d ?\d{4}",
        f"(?i:ssn|social security){_NUMBER_LABEL}",
    ),
    Format("passport", r"[A-Z]{0,2}\d[A-Z0-9]{5,8}", f"(?i:passport){_NUMBER_LABEL}"),
    Format("ipv4", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    Format("phone", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}", r"(?:\+?1[ .-]?)?"),
    Format(
        "phone", _PHONE_DIGITS, rf"(?:\+{_COUNTRY}[ .-]?|00{_COUNTRY} )(?:\(0\) ?)?"
    ),
    Format("phone", r"[17]\d{3} \d{6}", "0"),
    Format("phone", r"[1-9]\d{1,3}\) ?\d{3,4} ?\d{3,4}", r"\(0"),
    Format("phone", r"[1-9](?:[ .]\d\d){4}|[1-9]\d{1,3}[ /]\d{3,4} ?\d{4}", "0"),
    Format(
        "phone",
        r"[1-9]\d{6,10}|\d{3}-\d{4}",
        f"(?i:fax|mobile|phone|tel){_NUMBER_LABEL}0?",
    ),
    Format(
        "street",
        rf"[1-9]\d{{0,4}} (?:\p{{Lu}}\p{{Ll}}{{1,30}} ){{1,3}}(?:{STREET_WORDS})",
    ),
    Format("street", rf"\p{{Lu}}\p{{Ll}}{{2,30}}(?:{STREET_ENDINGS}) [1-9]\d{{0,2}}"),
    Format(
        "device",
        rf"(?:{_HEX}{{1,4}}:){{7}}{_HEX}{{1,4}}|(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}",
    ),
    Format(
        "device", rf"{_HEX}{{4}}:(?:{_HEX}{{1,4}}:){{0,5}}(?::{_HEX}{{1,4}}){{1,6}}"
    ),
)

_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE = rf"(?:{'|'.join(chain(*TITLES.values()))})\.? "
# After "Dr.", these words start a new sentence and should not match as names.
_NAME_STOPWORD_LOOKAHEAD = r"(?!(?:The|This|That|He|She|It|They|We|In|And|But)\b)"
_FAMILY_NAME = (
    _NAME_STOPWORD_LOOKAHEAD
    + r"(?:\p{Lu}')?\p{Lu}\p{Ll}{1,30}(?:-?\p{Lu}\p{Ll}{1,30})?"
)
# Initials and particles before a family name, which are not replaced.
_INITIALS_AND_PARTICLES = r"(?:\p{Lu}\. ){0,2}(?:(?:van de[nr]|van|von|de la|de) )?"
# The lookahead rejects most words before the long title and name alternations are tried.
_PERSON = (
    r"(?=\p{Lu}\p{Ll}++\.? [\p{Lu}dv])"
    rf"(?:{_TITLE}(?:{_FAMILY_NAME} )?|(?:{_GIVEN_NAME}) ){_INITIALS_AND_PARTICLES}{_FAMILY_NAME}"
)
_NAME_PARTS = rf"^({_TITLE})?({_FAMILY_NAME}(?= )|(?:{_GIVEN_NAME})$)?( ?{_INITIALS_AND_PARTICLES})({_FAMILY_NAME})?$"
_IDENTIFIERS = "|".join(f"(?:{fmt.cue})(?:{fmt.value})" for fmt in FORMATS)


def build_mention_pattern(names: Column | None = None) -> Column:
    """Build the regex for all mentions, including standalone words from the `names` array."""
    base_pattern = F.lit(rf"(?<![\p{{L}}\p{{N}}])(?:{_IDENTIFIERS}|{_PERSON}")
    alternatives = (
        base_pattern if names is None else F.concat_ws("|", base_pattern, names)
    )
    return F.concat(alternatives, F.lit(r")(?![\p{L}\p{N}])"))


def extract_names(mentions: Column) -> Column:
    """Return the distinct given and family names in `mentions`, each sorted before its prefixes."""
    name_pairs = F.transform(
        mentions, lambda mention: F.array(*_extract_name_groups(mention)[1::2])
    )
    return F.sort_array(
        F.array_distinct(F.array_remove(F.flatten(name_pairs), "")), asc=False
    )


def extract_given_names(mentions: Column) -> Column:
    """Return the distinct given names in an array of mentions."""
    return F.array_distinct(
        F.transform(mentions, lambda mention: _extract_name_groups(mention)[1])
    )


def is_female_title(cue: Column) -> Column:
    """Return true if `cue` is a female title, false if it is a male title, and null otherwise."""
    title = F.rtrim(cue, F.lit(". "))
    return F.when(title.isin(TITLES["female"]), True).when(
        title.isin(TITLES["male"]), False
    )


def parse_mention(mention: Column, given_names: Column) -> Column:
    """Parse a mention into an array of (`kind`, `cue`, `written`) structs.

    `given_names` holds the given names found in the same text. `written` is empty for a missing
    given or family name, and for a digit-only string that fails the Luhn check, which is more
    likely an order or serial number.
    """

    def make_part(kind: str, cue: Column, value: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), cue.alias("cue"), value.alias("written")
        )

    title, given_name, separator, family_name = _extract_name_groups(mention)
    parts = F.array(
        make_part("given_name", title, given_name),
        make_part("family_name", separator, family_name),
    )
    given_name_only = F.array(make_part("given_name", F.lit(""), mention))
    parts = F.when(F.array_contains(given_names, mention), given_name_only).otherwise(
        parts
    )
    for fmt in reversed(FORMATS):
        pattern = f"^({fmt.cue})({fmt.value})$"
        matched_part = make_part(
            fmt.kind, *(F.regexp_extract(mention, pattern, group) for group in (1, 2))
        )
        parts = F.when(mention.rlike(pattern), F.array(matched_part)).otherwise(parts)
    fails_luhn_check = F.when(mention.rlike(r"^\d+$"), luhn_remainder(mention) != 0)
    return F.when(
        fails_luhn_check, F.array(make_part("card", mention, F.lit("")))
    ).otherwise(parts)


def luhn_remainder(digits: Column) -> Column:
    """Return the Luhn sum modulo 10, which is 0 for a card number with a valid check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (1 + index % 2)
        return F.when(product > 9, product - 9).otherwise(product)

    terms = F.transform(F.split(F.reverse(digits), ""), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda acc, term: acc + term) % 10


def canonicalize(kind: Column, value: Column) -> Column:
    """Normalize a value to the canonical form shared by all mentions of the same entity."""
    masculine_form = value
    for male_suffix, female_suffix in GENDERED_ENDINGS.items():
        masculine_form = F.regexp_replace(
            masculine_form, f"{female_suffix}$", male_suffix
        )
    return (
        F.when(kind.isin(*NUMBER_KINDS), F.regexp_replace(value, SEPARATOR, ""))
        .when(kind.isin("email", "device"), F.lower(value))
        .when(kind == "family_name", masculine_form)
        .otherwise(value)
    )


def _extract_name_groups(mention: Column) -> list[Column]:
    return [F.regexp_extract(mention, _NAME_PARTS, group) for group in range(1, 5)]
