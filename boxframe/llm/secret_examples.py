"""Labelled findings to bootstrap a scanner, for teams that have not yet triaged findings of their own.

Real credentials can't be published as training data, so these are synthetic: fake keys and common false positives,
each in its typical context. None of the values is or ever was valid.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from boxframe.llm.secret_scan import DICTIONARY, KEY_PREFIXES, list_candidates

# Possible values for each template {field}.
_CHOICES = {
    "word": DICTIONARY,
    "prefix": KEY_PREFIXES,
    "secret_name": "password PASSWORD passwd db_pwd secret client_secret token TOKEN auth_token api_key apiKey".split(),
    "key_name": "key access_key SECRET_KEY private_key auth credentials password_prod token2".split(),
    "harmless_name": "id request_id uuid commit sha256 md5 checksum etag digest revision integrity public_key".split(),
    "is": [
        "=",
        "=",
        " = ",
        ": ",
        ' = "',
        '="',
        '": "',
        " = '",
        "' => '",
        ":\t",
        "  =  ",
    ],
    "is_quoted": ['="', ' = "', '": "', ' => "'],
    "similar_name": "author authors keyword keywords keyboard key sort_key max_tokens tokenizer token_type".split(),
    "literal": "null None nil true false True False str string int yes no 0 1 ... *** TODO $1 %s {} [] ?".split(),
    "separator": [";", ",", "&", " ", ", "],
    "placeholder": (
        "changeme your_api_key_here <your-token> ${API_TOKEN} $DB_PASSWORD xxxxxxxxxxxxxxxx ******** [REDACTED]"
        " os.environ.get( {{secret_value}} 0000000000000000 placeholder REPLACE_WITH_YOUR_KEY undefined required"
    ).split(),
    "pretend": "dummy example fake mock sample".split(),
    "mark": ["", "", "", "!", "#", "$%", "*"],
    "any_path": [
        "",
        "",
        "web",
        "crawl/7",
        ".env",
        "config/settings.py",
        "src/main.go",
        "tests/test_api.py",
        "go.sum",
    ],
    "live_path": [
        "",
        "web",
        ".env",
        "config/settings.py",
        "deploy/values.yaml",
        "src/main.go",
    ],
    "test_path": [
        "tests/test_api.py",
        "docs/usage.md",
        "examples/client.js",
        "fixtures/users.json",
    ],
}

# Each entry is (is_secret label for the line's candidates, path field, line template).
_TEMPLATES = (
    (True, "any_path", "{secret_name}{is}{hex}{mark}"),
    (True, "any_path", "{secret_name}{is}{HEX}{mark}"),
    (True, "any_path", "{secret_name}{is}{alnum}{mark}"),
    (True, "any_path", "{secret_name}{is}{base64}"),
    (True, "any_path", "{secret_name}{is}{uuid}"),
    (True, "any_path", "{secret_name}{is}{short}{mark}{number}"),
    (True, "any_path", "{secret_name}{is}{tiny}{mark}"),
    (True, "any_path", "{secret_name}{is}{name}{digit}{mark}"),
    (True, "any_path", "{secret_name}{is}{pin}"),
    (True, "any_path", '{secret_name}{is_quoted}{short}{separator}{tiny}"'),
    (True, "any_path", '{secret_name}{is_quoted}{name} {name} {name} {name}"'),
    (True, "any_path", '{secret_name}{is_quoted}{Word} {word} {alnum}"'),
    (True, "any_path", '{similar_name}{is_quoted}{word} {prefix}{alnum}"'),
    (True, "any_path", 'auth{is_quoted}Bearer {alnum}"'),
    (True, "any_path", "{key_name}{is}{hex}"),
    (True, "any_path", "{key_name}{is}{base64}"),
    (True, "any_path", "{key_name}{is}{short}{mark}{number}"),
    (True, "any_path", "Bearer {alnum}"),
    (True, "any_path", "{word} {prefix}{alnum}"),
    (True, "any_path", "{word} {prefix}{ALNUM}"),
    (True, "any_path", "{word}{is}{prefix}{alnum}"),
    (True, "any_path", "postgres://{word}:{short}@db.invalid:5432"),
    (
        True,
        "any_path",
        "-----BEGIN PRIVATE KEY-----\n{base64}\n{base64}\n-----END PRIVATE KEY-----",
    ),
    (True, "live_path", "{pretend} {word} {secret_name}{is}{hex}"),
    (False, "test_path", "{pretend} {word} {secret_name}{is}{hex}"),
    (False, "any_path", "{secret_name}{is}{placeholder}"),
    (False, "any_path", "{word}_{secret_name}{is}{placeholder}"),
    (False, "any_path", "{secret_name}{is}{word}.{word}_{word}"),
    (False, "any_path", "{secret_name}{is}{literal}"),
    (False, "any_path", "{secret_name}{is}{word}"),
    (False, "any_path", '{secret_name}{is_quoted}{Word} {word} {word}"'),
    (False, "any_path", "{similar_name}{is}{number}"),
    (False, "any_path", "{similar_name}{is}{name}"),
    (False, "any_path", "{similar_name}{is}{Name}"),
    (False, "any_path", '{similar_name}{is_quoted}{Name}{separator}{Name}"'),
    (False, "any_path", "postgres://{word}:password@db.invalid:5432"),
    (False, "any_path", "{harmless_name}{is}{hex}"),
    (False, "any_path", "{harmless_name}{is}{base64}"),
    (False, "any_path", "{harmless_name}{is}{uuid}"),
    (False, "any_path", "{harmless_name} {hex}"),
    (False, "any_path", "and {HEX}, then {uuid}"),
    (False, "any_path", "and {digits}{mark}"),
    (False, "any_path", "and {LETTERS}{mark}"),
    (False, "any_path", "note: {letters}"),
    (False, "any_path", "and {word}_{word}_{word}_{word}{number}"),
    (False, "any_path", "and {word}{Word}{Word}{Word}{Word}"),
    (False, "any_path", "and {word}/{word}/{number}/{word}-{word}"),
)


def generate_training_findings(
    spark: SparkSession, lines_per_template: int = 100
) -> DataFrame:
    """Generate labelled candidates for `fit_secret_scanner` from the templates. The output is deterministic."""
    cases = " ".join(
        f"WHEN {index} THEN struct({label} AS is_secret, {_field_sql(path, 0)} AS path, {_line_sql(line)} AS line)"
        for index, (label, path, line) in enumerate(_TEMPLATES)
    )
    ids = spark.range(lines_per_template * len(_TEMPLATES), numPartitions=1)
    # Wrapping the CASE in a lambda bypasses code generation; interpreting it is faster for so few rows.
    lines = ids.selectExpr(
        "id",
        f"inline(transform(array(id), id -> CASE id % {len(_TEMPLATES)} {cases} END))",
    )
    text = expr(
        f"concat({_field_sql('word', -1)}, '. ', line, ' ', {_field_sql('word', -2)})"
    )
    return list_candidates(
        lines.select("is_secret", "path", text.alias("text")), "path"
    )


def _line_sql(template: str) -> str:
    parts = re.split(r"\{(\w+)\}", template)
    return f"concat({', '.join(_field_sql(part, i) if i % 2 else _quote_sql_string(part) for i, part in enumerate(parts) if part)})"


def _field_sql(name: str, salt: int) -> str:
    """Build the SQL for a pseudorandom field value, seeded by the row's `id` and `salt`."""
    row_hash = f"xxhash64(id, {salt})"
    digest = f"sha2(concat(id, ':{salt}'), 512)"
    base64 = f"base64(unhex(left({digest}, 112)))"
    length = f"int(16 + pmod({row_hash}, 40))"
    field_exprs = {
        "hex": f"left({digest}, {length})",
        "base64": f"left({base64}, {length} + 8)",
        "alnum": f"left(translate({base64}, '+/', 'x7'), {length})",
        "letters": f"left(translate({digest}, '0123456789', 'inorstuhle'), int(16 + pmod({row_hash}, 8)))",
        "short": f"left(translate({base64}, '+/', 'x7'), int(8 + pmod({row_hash}, 6)))",
        "tiny": f"left(translate({base64}, '+/', 'x7'), int(4 + pmod({row_hash}, 4)))",
        "name": f"left(translate({digest}, '0123456789', 'inorstuhle'), int(3 + pmod({row_hash}, 6)))",
        "pin": f"left(translate({digest}, 'abcdef', '135790'), int(4 + pmod({row_hash}, 5)))",
        "digit": f"string(pmod({row_hash}, 10))",
        "digits": f"left(translate({digest}, 'abcdef', '135790'), int(16 + pmod({row_hash}, 8)))",
        "number": f"string(pmod({row_hash}, 2030))",
        "uuid": f"regexp_replace({digest}, '^(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.{{12}}).*', '$1-$2-$3-$4-$5')",
    }
    if name in _CHOICES:
        return _choice_sql(_CHOICES[name], row_hash)
    if name in field_exprs:
        return field_exprs[name]
    return (
        f"{'upper' if name.isupper() else 'initcap'}({_field_sql(name.lower(), salt)})"
    )


def _choice_sql(options: Sequence[str], row_hash: str) -> str:
    return f"split_part({_quote_sql_string('|'.join(options))}, '|', int(1 + pmod({row_hash}, {len(options)})))"


def _quote_sql_string(text: str) -> str:
    """Quote `text` as a SQL string literal. Dollar signs are escaped to prevent Spark's ${...} substitution."""
    return (
        "'" + re.sub(r"['\\$\n]", lambda match: f"\\u{ord(match[0]):04x}", text) + "'"
    )
