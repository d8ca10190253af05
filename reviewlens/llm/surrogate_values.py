"""Column expressions that generate a surrogate for an entity and format it like the original mention.

Every random choice is derived from a hash of `seed`, so the output is deterministic for a given seed.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewlens.llm.personal_data import (
    GENDERED_ENDINGS,
    GIVEN_NAMES,
    NUMBER_KINDS,
    SEPARATOR,
    STREET_ENDINGS,
    STREET_WORDS,
    luhn_remainder,
)

# Script -> (consonants, vowels, family name suffixes).
_NAME_PARTS_BY_SCRIPT = {
    "Latin": ("bcdfghklmnprstvz", "aeiou", ["ley", "man", "nez", "rd", "son", "ton"]),
    "Cyrillic": ("бвгдзклмнпрстх", "аеиоу", ["ков", "нов", "рин", "шев"]),
    "Greek": ("βγδζκλμνπρστφ", "αειο", ["λάτος", "πουλος", "ράκος"]),
}


def generate_surrogate(
    kind: Column, value: Column, is_female: Column, seed: Column, extra_length: int
) -> Column:
    """Generate a canonical surrogate with the same kind, format, script and gender as `value`.

    `extra_length` relaxes the format, usually by lengthening the value, for entities that have
    exhausted their format-preserving candidates.
    """
    padded = F.concat(value, F.lit("0" * extra_length))
    tld = F.regexp_extract(value, r"\.[^.]*$", 0)
    email_prefix = F.concat(
        F.lit("x" * extra_length), F.left(value, F.length(value) - F.length(tld))
    )
    is_hexadecimal = value.rlike("^[0-9a-fA-F:]+$")
    return (
        F.when(
            kind == "given_name",
            _generate_given_name(value, is_female, seed, 1 + extra_length),
        )
        .when(
            kind == "family_name", _generate_family_name(value, seed, 2 + extra_length)
        )
        .when(kind == "street", _generate_street_address(value, seed, 2 + extra_length))
        .when(kind == "email", F.concat(_randomize_characters(email_prefix, seed), tld))
        .when(kind == "ipv4", _generate_ipv4(value, seed, keep_widths=not extra_length))
        .when(kind == "card", _generate_card_number(padded, seed))
        .when(kind == "iban", _generate_iban(padded, seed))
        .when(
            kind == "phone",
            F.overlay(
                _randomize_characters(padded, seed),
                _seeded_choice("23456789", seed, -1),
                1,
            ),
        )
        .when(is_hexadecimal, _randomize_characters(padded, seed, latin="abcdef"))
        .otherwise(_randomize_characters(padded, seed))
    )


def apply_original_format(
    kind: Column, original: Column, canonical: Column, surrogate: Column
) -> Column:
    """Format `surrogate` with the separators, case or feminine suffix `original` adds to `canonical`."""

    def restore_case(original_char: Column, char: Column) -> Column:
        return F.when(original_char != F.lower(original_char), F.upper(char)).otherwise(
            char
        )

    def restore_separator(original_char: Column, index: Column) -> Column:
        position = F.length(
            F.regexp_replace(F.left(original, index + 1), SEPARATOR, "")
        )
        return F.when(original_char.rlike(SEPARATOR), original_char).otherwise(
            F.substring(surrogate, position, 1)
        )

    feminine = surrogate
    for male_suffix, female_suffix in GENDERED_ENDINGS.items():
        feminine = F.regexp_replace(feminine, f"{male_suffix}$", female_suffix)
    original_chars = F.split(original, "")
    extra_chars = F.substr(surrogate, F.length(canonical) + 1)
    return (
        F.when(original == canonical, surrogate)
        .when(
            kind.isin(*NUMBER_KINDS),
            F.concat_ws(
                "", F.transform(original_chars, restore_separator), extra_chars
            ),
        )
        .when(kind == "family_name", feminine)
        .otherwise(
            F.concat_ws(
                "", F.zip_with(original_chars, F.split(surrogate, ""), restore_case)
            )
        )
    )


def _seeded_index(
    seed: Column, salt: Column | int, num_choices: Column | int
) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(salt)), num_choices).cast("int")


def _seeded_choice(
    choices: str | list[str], seed: Column, salt: Column | int
) -> Column:
    return _string_array_literal(choices)[_seeded_index(seed, salt, len(choices))]


def _string_array_literal(words: str | list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _select_by_script(text: Column, choices: dict[str, Column]) -> Column:
    """Select the choice for the script of the first character of `text`, defaulting to Latin."""
    selected = choices["Latin"]
    for script, choice in choices.items():
        if script != "Latin":
            selected = F.when(text.rlike(rf"^\p{{Is{script}}}"), choice).otherwise(
                selected
            )
    return selected


def _randomize_characters(
    value: Column, seed: Column, latin: str = string.ascii_lowercase
) -> Column:
    """Randomize digits and letters, preserving type, script and case. Other characters are unchanged."""
    alphabets = {
        script: "".join(name_parts[:2])
        for script, name_parts in _NAME_PARTS_BY_SCRIPT.items()
    }
    alphabets["Latin"] = latin

    def randomize_char(char: Column, index: Column) -> Column:
        letter_by_script = {
            script: _seeded_choice(letters, seed, index)
            for script, letters in alphabets.items()
        }
        letter = _select_by_script(char, letter_by_script)
        return (
            F.when(char.rlike(r"\p{N}"), _seeded_choice(string.digits, seed, index))
            .when(char.rlike(r"\p{Lu}"), F.upper(letter))
            .when(char.rlike(r"\p{L}"), letter)
            .otherwise(char)
        )

    return F.concat_ws("", F.transform(F.split(value, ""), randomize_char))


def _generate_given_name(
    value: Column, is_female: Column, seed: Column, num_parts: int
) -> Column:
    """Sample `num_parts` other names from the list containing `value` and join them with hyphens.
    For an unlisted name, match its script and, if known, its gender."""

    def get_names_for_gender(script: str) -> Column:
        female, male = (
            _string_array_literal(GIVEN_NAMES[script, gender])
            for gender in ("female", "male")
        )
        return (
            F.when(is_female, female)
            .when(~is_female, male)
            .otherwise(F.concat(female, male))
        )

    def sample_name(pool: Column) -> Column:
        candidates = F.array_remove(pool, value)
        return F.concat_ws(
            "-",
            *(
                candidates[_seeded_index(seed, i, F.size(candidates))]
                for i in range(num_parts)
            ),
        )

    fallback_lists = {
        script: get_names_for_gender(script) for script in _NAME_PARTS_BY_SCRIPT
    }
    name_lists = F.array(*map(_string_array_literal, GIVEN_NAMES.values()))
    matching_list = F.get(
        F.filter(name_lists, lambda names: F.array_contains(names, value)), 0
    )
    return sample_name(
        F.coalesce(matching_list, _select_by_script(value, fallback_lists))
    )


def _generate_family_name(value: Column, seed: Column, num_syllables: int) -> Column:
    names = {}
    for script, (consonants, vowels, suffixes) in _NAME_PARTS_BY_SCRIPT.items():
        name_parts = [
            consonants.upper(),
            vowels,
            *[consonants, vowels] * (num_syllables - 1),
            suffixes,
        ]
        names[script] = F.concat(
            *(_seeded_choice(choices, seed, i) for i, choices in enumerate(name_parts))
        )
    return _select_by_script(value, names)


def _generate_street_address(value: Column, seed: Column, num_syllables: int) -> Column:
    """Generate a street name and house number, preserving the street type."""
    digits = _randomize_characters(F.regexp_extract(value, r"\d+", 0), seed)
    renumbered = F.regexp_replace(
        value, r"\d+", F.overlay(digits, _seeded_choice("123456789", seed, -1), 1)
    )
    name_pattern = rf"\p{{Lu}}.*(?= (?:{STREET_WORDS})$|(?:{STREET_ENDINGS}) \d)"
    return F.regexp_replace(
        renumbered, name_pattern, _generate_family_name(value, seed, num_syllables)
    )


def _generate_ipv4(value: Column, seed: Column, keep_widths: bool) -> Column:
    def randomize_octet(octet: Column, index: Column) -> Column:
        limits = F.lit([0, 10, 100, 256])
        low, high = (
            (limits[F.length(octet) - 1], limits[F.length(octet)])
            if keep_widths
            else (0, 256)
        )
        return (low + _seeded_index(seed, index, high - low)).cast("string")

    return F.concat_ws(".", F.transform(F.split(value, r"\."), randomize_octet))


def _generate_card_number(value: Column, seed: Column) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""
    middle_digits = _randomize_characters(
        F.substring(value, 2, F.length(value) - 2), seed
    )
    payload = F.concat(F.substring(value, 1, 1), middle_digits)
    check_digit = F.pmod(-luhn_remainder(F.concat(payload, F.lit("0"))), 10)
    return F.concat(payload, check_digit.cast("string"))


def _generate_iban(value: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid mod-97 check digits."""
    country = F.substring(value, 1, 2)
    account = _randomize_characters(F.substr(value, F.lit(5)), seed)

    def update_mod97(acc: Column, char: Column) -> Column:
        return F.concat(acc.cast("string"), F.conv(char, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), account)
