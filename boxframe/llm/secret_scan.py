"""Find and redact credentials, with a random forest that removes false positives.

A high-recall regex extracts the candidates. MLlib trains the forest on labelled findings, using each candidate's
length, character transitions, dictionary coverage, path and neighbouring words. The trees are then compiled into one
SQL expression, so scanning and redacting take a single pass of built-in functions, with no Python UDFs and no shuffle.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    exists,
    explode,
    expr,
    floor,
    get,
    greatest,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from boxframe.llm.frames import text_column, row_struct
from boxframe.session import checkpoint

MASK = "[REDACTED]"

_SECRET_NAMES = "auth|bearer|credential|key|passphrase|passw|pwd|secret|token"
_AFTER_SECRET_NAME = rf"(?<=(?i:{_SECRET_NAMES})\w{{0,8}})"
_ASSIGNMENT_PATTERN = r"[\"']?\]?\h*+(?>=>|:=|={1,3}|:)\h*+"
# An unquoted value must not be the rest of a URL or the name in another assignment.
_NOT_NAME_LOOKAHEAD = rf"(?![/=]/|[\w.-]{{1,40}}=[^=\s\"']|[$\w.-]++(?={_ASSIGNMENT_PATTERN}){_AFTER_SECRET_NAME})"
_PRIVATE_KEY_HEADER = r"-----BEGIN [A-Z ]{0,24}PRIVATE KEY(?: BLOCK)?-----"
# A quoted value may span lines only if it starts with a word or base64 character, because the quote could also be
# closing a prompt such as "password: ".
_QUOTED_VALUE_PATTERN = "|".join(
    rf"(?<={q})(?:(?=[\w+/])(?:[^{q}\\]++|\\[\s\S]|{q}{q})++|(?:[^{q}\\\r\n]++|\\.|{q}{q})++)(?={q}(?!\w))"
    for q in "\"'`"
)

# Group 1 captures the preceding assignment, which is not part of the candidate: a lookbehind can't span unbounded
# whitespace. Both main branches start with a check that rejects most positions in the text in one step.
CANDIDATE_PATTERN = (
    rf"((?=[\"'\]\h=:])(?<=\w)(?={_ASSIGNMENT_PATTERN}){_AFTER_SECRET_NAME}{_ASSIGNMENT_PATTERN}[\"'`]?+)"
    # A value of any length after a secret-like name.
    rf"(?!{_PRIVATE_KEY_HEADER})(?:{_QUOTED_VALUE_PATTERN}|(?!:){_NOT_NAME_LOOKAHEAD}[^\s\"'`,;&]++)"
    r"|(?<![A-Za-z0-9+/_])(?:"
    # A private key, with or without its END line.
    rf"{_PRIVATE_KEY_HEADER}"
    r"(?:[^-]*+(?:-(?!----)[^-]*+){0,16}-----END [A-Z ]{1,48}-----|\s*+[A-Za-z0-9+/=\r\n]*+)"
    # The password in a URL, or a value that is assigned to any other name.
    r"|(?<=[=:\"']|[=:] )(?:(?<=:)[^\s\"'/:@]{4,}+(?=@[\w.-]+[:/])"
    rf"|(?<=[=:] ?[\"']?){_NOT_NAME_LOOKAHEAD}[^\s\"'`,;&]{{8,}}+)"
    # A long base64 or base64url token that contains a digit, or an uppercase letter after its first character.
    r"|(?<!-)(?=[\w+/-]{16})(?=[A-Za-z+/_-]*+\d|[\w+/-][a-z+/_-]*+[A-Z])"
    rf"(?:eyJ[\w-]++\.[\w-]++\.[\w-]++|[\w+/-]++(?:(?!{_AFTER_SECRET_NAME})={{1,2}}+(?![\w\"']))?)"
    r")"
)

# Common words in English and source code, in alphabetical order.
DICTIONARY = """
    access account add address admin all and api app application auth back base body build cache call change check class
    client code com config content context count create data database date debug default demo dev doc dummy email end
    env error event example fake field file find first for form format from function get group handler hash header here
    home host http image index info input insert item key last length lib line link list load local log login main
    manager map max message method model module name new next node none not null number object old option order
    output page param pass password path place placeholder port post private process prod project public query read
    redacted release replace request resource response result return root run sample script secret server service
    session set setting size source start state static status store string system table test text the this time token
    type update url user util value version view web with word work write your
""".split()

# Key prefixes of widely used services.
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "eyJ",
    "gho_",
    "ghp_",
    "glpat-",
    "hf_",
    "npm_",
    "sk-",
    "sk_live_",
    "xoxb-",
)

_CREDENTIAL_NAMES = "api_?key|passphrase|passw(?:or)?d|pwd|secret|token"
_HARMLESS_NAMES = r"checksum|commit|digest|etag|hash|(?<![a-z])id\b|integrity|md5|public|revision|sha\d|uuid|version"
_FINDING_FIELDS = ("value", "before", "after", "path")
_CONTEXT_CHARS = 48
_OFFSET_BLOCK = 128


@dataclass(frozen=True)
class SecretScanner:
    """A fitted random forest, as SQL that maps a `features` array to the fraction of trees predicting a secret."""

    forest: str
    dictionary: Sequence[str]

    def scan(
        self,
        docs: DataFrame,
        path: str | None = None,
        threshold: float = 0.5,
        mask: str = MASK,
    ) -> DataFrame:
        """Add each text's `findings`, its secret count `n_secrets`, and the `redacted` text.

        A finding has the candidate's zero-based character offsets `start` and `end`, its `score`, and `is_secret`,
        which is true when the score is at least `threshold`. `path` names the source path column; an omitted or null
        path is treated as empty. Null or empty text has no findings and is left unchanged. Rows are scanned
        independently, so duplicate rows get the same result.
        """
        temp_col = f"_{uuid.uuid4().hex}"
        candidates = col(temp_col)
        featurized = transform(
            _extract_candidates(path),
            lambda x: x.withField("features", finding_features(x, self.dictionary)),
        )
        scored = zip_with(
            candidates,
            expr(f"transform({temp_col}.features, features -> {self.forest})"),
            lambda x, score: x.withField("score", score).withField(
                "is_secret", score >= threshold
            ),
        )
        outputs = {
            "findings": _with_offsets(candidates),
            "n_secrets": F.size(F.filter(candidates, lambda x: x["is_secret"])),
            "redacted": _redact_text(candidates, mask),
        }
        return (
            docs.withColumn(temp_col, featurized)
            .withColumn(temp_col, scored)
            .withColumns(outputs)
            .drop(temp_col)
        )

    def redact(
        self,
        docs: DataFrame,
        path: str | None = None,
        threshold: float = 0.5,
        mask: str = MASK,
    ) -> DataFrame:
        """Replace the secrets in `text` with `mask`, keeping all rows and leaving other columns unchanged."""
        scanned = self.scan(
            docs.select(row_struct(), "text", _string_or_empty(path).alias("path")),
            "path",
            threshold,
            mask,
        )
        return scanned.select(
            col("row").withField("text", col("redacted")).alias("row")
        ).select("row.*")


def list_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Return one row per candidate, replacing `text` with its `value`, `before` and `after` context, and `path`.

    Label these rows in an `is_secret` column to train a scanner on them.
    """
    temp_col = f"_{uuid.uuid4().hex}"
    exploded = docs.withColumn(temp_col, explode(_extract_candidates(path)))
    return exploded.withColumns(
        {name: col(temp_col)[name] for name in _FINDING_FIELDS}
    ).drop(temp_col, "text")


def fit_secret_scanner(
    findings: DataFrame,
    dictionary: Sequence[str] = DICTIONARY,
    num_trees: int = 15,
    depth: int = 9,
    seed: int = 42,
) -> SecretScanner:
    """Train on all `findings` that have a `value` and a boolean `is_secret`. A null context or path counts as empty.

    If there are no such rows, there are no known false positives, so every candidate is classified as a secret.
    """
    finding = struct(*(_string_or_empty(name).alias(name) for name in _FINDING_FIELDS))
    train_df = findings.dropna(subset=["value", "is_secret"]).select(
        array_to_vector(_let(finding, lambda x: finding_features(x, dictionary))).alias(
            "features"
        ),
        col("is_secret")
        .cast("boolean")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "binary"}}),
    )
    if (train_df := checkpoint(train_df)).isEmpty():
        return SecretScanner("1D", dictionary)
    classifier = RandomForestClassifier(
        numTrees=num_trees,
        maxDepth=depth,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.5",
        seed=seed,
    )
    votes = [tree_to_sql(tree.toDebugString) for tree in classifier.fit(train_df).trees]
    return SecretScanner(f"({' + '.join(votes)}) / {num_trees}D", dictionary)


def finding_features(finding: Column, dictionary: Sequence[str]) -> Column:
    """Build the feature array for a struct of `value`, `before`, `after` and `path`."""
    value = finding["value"]
    before = lower(finding["before"])
    path = lower(finding["path"])
    context = concat_ws(" ", before, lower(finding["after"]))
    length = greatest(F.length(value), lit(1))
    word_pattern = (
        "|".join(map(re.escape, sorted(dictionary, key=len, reverse=True))) or "$^"
    )

    def match_ratio(pattern: str) -> Column:
        return regexp_count(value, lit(pattern)) / length

    features = [
        length,
        # Transitions between lowercase, uppercase and digits; repeated characters; and character class ratios.
        match_ratio(r"[a-z](?=[A-Z0-9])|[A-Z](?=[a-z0-9])|[0-9](?=[A-Za-z])"),
        match_ratio(r"(.)(?=\1)"),
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[g-zG-Z]"),
        match_ratio(r"[/._-]"),
        match_ratio(r"\s"),
        # Dictionary coverage, known key prefixes, and placeholder or code syntax.
        1 - F.length(regexp_replace(value, f"(?i){word_pattern}", "")) / length,
        value.rlike(rf"(?<!\S)(?:{'|'.join(KEY_PREFIXES)}|-----BEGIN)"),
        value.rlike(r"^[$<{%\[]|[(\[]"),
        # Context features.
        before.rlike(
            rf"(?:{_SECRET_NAMES})\w{{0,8}}(?:{_ASSIGNMENT_PATTERN}|[\"']? {{1,3}})[\"'`]?\z"
        ),
        before.rlike(rf"(?:{_CREDENTIAL_NAMES}){_ASSIGNMENT_PATTERN}[\"'`]?\z"),
        before.rlike(rf"(?:{_HARMLESS_NAMES})\w{{0,8}}\W{{1,5}}\z"),
        before.rlike(rf"{_ASSIGNMENT_PATTERN}[\"'`]?\z"),
        before.rlike(r"://[^\s/]*:\z"),
        context.rlike(r"(?<![.@\w])(?:dummy|example|fake|mock|sample)"),
        # Path features.
        path.rlike("test|example|fixture|mock|sample|docs?/"),
        path.rlike(r"\.env|config|credential|secret|settings|deploy"),
        path.rlike(r"lock|\.sum$|\.min\.|vendor"),
    ]
    return array(*(feature.cast("double") for feature in features))


def tree_to_sql(debug_string: str) -> str:
    """Convert an MLlib tree's debug string to a SQL expression that predicts from an array named `features`."""

    def parse_node(lines: Iterator[str]) -> str:
        # A node is either "Predict: x" or "If (...)" <node> "Else (...)" <node>.
        line = next(lines)
        if not (split := re.search(r"If \(feature (\d+) <= (\S+)\)", line)):
            return str(round(float(line.split(":")[1])))
        left = parse_node(lines)
        _ = next(lines)
        right = parse_node(lines)
        return (
            left
            if left == right
            else f"if(features[{split[1]}] <= {float(split[2])!r}D, {left}, {right})"
        )

    return parse_node(iter(debug_string.splitlines()[1:]))


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return transform(array(value), func)[0]


def _string_or_empty(column: str | None) -> Column:
    return coalesce(col(column).cast("string"), lit("")) if column else lit("")


def _extract_candidates(path: str | None) -> Column:
    """Extract each candidate's `value`, `lead` (all text since the previous candidate), context and path."""
    text = _string_or_empty("text")

    def build_structs(matches: Column, assignments: Column, gaps: Column) -> Column:
        def build_candidate(match: Column, index: Column) -> Column:
            # Collapse whitespace so that the assigned name stays within the context window.
            assignment = regexp_replace(assignments[index], r"\h+", " ")
            before = concat_ws("", get(matches, index - 1), gaps[index], assignment)
            return struct(
                concat(gaps[index], assignments[index]).alias("lead"),
                substr(match, F.length(assignments[index]) + 1).alias("value"),
                F.right(before, lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
                _string_or_empty(path).alias("path"),
            )

        return transform(matches, build_candidate)

    context_parts = array(
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 1),
        F.split(text, CANDIDATE_PATTERN),
    )
    return _let(
        regexp_extract_all(text, lit(CANDIDATE_PATTERN), 0),
        lambda matches: _let(
            when(F.size(matches) > 0, context_parts),
            lambda x: build_structs(matches, x[0], x[1]),
        ),
    )


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0), lambda acc, x: acc + x)


def _offset_deltas(candidates: Column) -> Column:
    """Return each candidate's end offset in characters, relative to the end of the previous candidate."""
    return transform(candidates, lambda x: F.length(x["lead"]) + F.length(x["value"]))


def _with_offsets(candidates: Column) -> Column:
    """Return findings with their offsets. Offsets are prefix sums, computed in blocks to scale to many findings."""

    def sum_block(deltas: Column, block_id: Column, size: Column) -> Column:
        return _array_sum(F.slice(deltas, block_id * _OFFSET_BLOCK + 1, size))

    def build_finding(
        deltas: Column, block_sums: Column, candidate: Column, index: Column
    ) -> Column:
        block_id = floor(index / _OFFSET_BLOCK).cast("int")
        return _let(
            _array_sum(F.slice(block_sums, 1, block_id))
            + sum_block(deltas, block_id, index % _OFFSET_BLOCK + 1),
            lambda end: struct(
                (end - F.length(candidate["value"])).alias("start"),
                end.alias("end"),
                *(candidate[name].alias(name) for name in ("score", "is_secret")),
            ),
        )

    block_ids = sequence(lit(0), floor(F.size(candidates) / _OFFSET_BLOCK).cast("int"))
    return _let(
        _offset_deltas(candidates),
        lambda deltas: _let(
            transform(
                block_ids,
                lambda block_id: sum_block(deltas, block_id, lit(_OFFSET_BLOCK)),
            ),
            lambda block_sums: transform(
                candidates, lambda x, index: build_finding(deltas, block_sums, x, index)
            ),
        ),
    )


def _redact_text(candidates: Column, mask: str) -> Column:
    segments = transform(
        candidates,
        lambda x: concat(x["lead"], when(x["is_secret"], mask).otherwise(x["value"])),
    )
    redacted = concat(
        array_join(segments, ""),
        substr(text_column(), _array_sum(_offset_deltas(candidates)) + 1),
    )
    return when(exists(candidates, lambda x: x["is_secret"]), redacted).otherwise(
        text_column()
    )
