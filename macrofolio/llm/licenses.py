"""Detect the licence of each file in a directory tree, using only built-in Spark expressions.

Licence files, and notices anywhere in other files, are matched to templates by the cosine
similarity of sparse TF-IDF vectors of word unigrams and bigrams. A file without its own notice
inherits from the licence file in the nearest enclosing directory.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    log,
    lower,
    max_by,
    octet_length,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from macrofolio.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from macrofolio.llm.salting import attach, add_partition_salt
from macrofolio.operators.frames import named_struct, with_computed_columns

UNRECOGNIZED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[sc]e|copying)([-_][\w-]+(\.\d+)?)?(\.(txt|md|rst|lesser))?\z"
)
_LINE_OR_SENTENCE_END = r"\n\s*|(?<=[.!?]) +(?=\p{Lu})"
_TOKEN = r"\p{L}+|\d+(?:\.\d+)?"

# Maximum number of consecutive lines or sentences in a notice.
_MAX_LINES = 32
# Long files are split across tasks in blocks of this many lines.
_BLOCK_LINES = 128
_COSINE_DIGITS = 6

# Words that introduce a licence without identifying it.
_LICENSE_INTRO_WORDS = (
    """available code content distributed document file identifier licence licenced
license licensed made program project provided published released software spdx terms under version
work""".split()
)
_STOP_WORDS = (
    _LICENSE_INTRO_WORDS
    + "a an and are as at for in is it its of the this to v".split()
)


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = 0.75,
) -> DataFrame:
    """Add the applicable licence to every row of ``files`` and drop the ``text`` column.

    ``path`` is relative, with ``/`` between directories. The columns added, or replaced if present,
    are ``license``, the ``cosine`` of its match, its ``origin`` (``notice``, ``license_file`` or
    ``inherited``) and ``license_path``, the file in which it was found. All four are null where
    no licence applies.

    A notice is a span of 1 to 32 lines or sentences; a licence file is also compared as a whole.
    Only passages that cannot reach ``min_cosine`` with any of the ``templates`` are pruned.
    An acronym-only template requires a licence file, a word that introduces a licence, or upper
    case with no exclamation: "MIT" and "license: mit" match; the German "Mit." and "MIT!" do not.

    A licence file that matches no template is ``NOASSERTION`` and overrides those in parent
    directories. If a file or directory has several licences, a grant takes precedence over "all
    rights reserved", then the higher cosine, then the name that sorts last. A null or empty text
    has no notice, and long texts are scanned in full. A row with a null path neither inherits nor
    propagates a licence. Duplicate rows get the same result, and empty input gives empty output.
    """
    path = col("row.path")
    text = coalesce("row.text", lit(""))
    is_license_file = coalesce(path.rlike(_LICENSE_FILE), lit(False))
    rows = files.select(struct("*").alias("row")).select(
        col("row").dropFields("text").alias("row"),
        text.alias("text"),
        named_struct(
            hash=xxhash64(text),
            size=octet_length(text),
            is_license_file=is_license_file,
        ).alias("content"),
        regexp_extract(path, r"(?s)^(.*/)?", 1).alias("directory"),
    )
    vocabulary = _build_vocabulary(files.sparkSession, templates)
    passages = _passages(rows, vocabulary.collect(), min_cosine)
    matches = _best_matches(passages, vocabulary, templates, min_cosine)

    in_license_file = col("content.is_license_file")
    finding = named_struct(
        grants=col("match.grants"),
        cosine=col("match.cosine"),
        license=coalesce("match.license", lit(UNRECOGNIZED)),
        path=path,
    )
    own_license = when(col("match").isNotNull() | in_license_file, finding)
    scanned = attach(
        add_partition_salt(rows.drop("text")), matches, ["content"]
    ).withColumn("own", own_license)
    scanned = add_partition_salt(scanned.drop("match"))

    effective_license = coalesce("own", "inherited")
    origin = (
        when(in_license_file, "license_file")
        .when(col("own").isNotNull(), "notice")
        .when(col("inherited").isNotNull(), "inherited")
    )
    output_row = (
        col("row")
        .withField("license", effective_license["license"])
        .withField("cosine", effective_license["cosine"])
        .withField("origin", origin)
        .withField("license_path", effective_license["path"])
    )
    resolved = attach(scanned, _resolve_inherited_licenses(scanned), ["directory"])
    return resolved.select(output_row.alias("row")).select("row.*")


def _passages(
    rows: DataFrame, vocabulary: Sequence[Row], min_cosine: float
) -> DataFrame:
    """Return the distinct ``passage`` texts of each ``content`` that might reach ``min_cosine``."""
    # A cosine just below the minimum can still round up to it.
    threshold = max(min_cosine - 10**-_COSINE_DIGITS, 0.0)
    key_terms = _select_key_terms(vocabulary, threshold)
    known_terms = [entry.term for entry in vocabulary]
    blocks = _score_lines(_blocks(rows, key_terms), key_terms, known_terms, threshold)

    def find_candidate_spans(start: Column) -> Column:
        def can_reach_threshold(count: Column) -> Column:
            return get("balance", start - 1 + count) >= get("balance", start - 1)

        key_flags = F.slice("has_key", start, _MAX_LINES)
        min_lines = array_position(key_flags, True).cast("int")
        counts = F.filter(sequence(min_lines, size(key_flags)), can_reach_threshold)
        spans = transform(counts, lambda count: named_struct(start=start, count=count))
        return when(min_lines > 0, spans)

    starts = sequence(lit(1), least(size("lines"), lit(_BLOCK_LINES)))
    spans = flatten(array_compact(transform(starts, find_candidate_spans)))
    passage = array_join(F.slice("lines", col("start"), col("count")), " ")
    # Emit one row per passage. The cosine computation reuses the deduplication shuffle.
    return (
        blocks.select("content", "lines", inline(spans))
        .select("content", passage.alias("passage"))
        .withColumn("number", xxhash64("passage"))
        .dropDuplicates(["content", "number"])
    )


def _select_key_terms(vocabulary: Sequence[Row], threshold: float) -> list[str]:
    """Return terms of which a passage needs at least one to reach a cosine of ``threshold``.

    The cosine is at most the norm of the template's unit vector restricted to the shared terms.
    Terms are therefore selected from each template until the remaining norm is below ``threshold``.
    Any order would be correct; bigrams go first because they are rarer than unigrams.
    """
    by_template = defaultdict(list)
    for entry in vocabulary:
        for posting in entry.uses:
            by_template[posting.template].append(
                (" " in entry.term, posting.weight, entry.term)
            )
    key_terms = set()
    for terms in by_template.values():
        squared_norm = 0.0
        for _, weight, term in sorted(terms):
            squared_norm += weight**2
            if squared_norm >= threshold**2:
                key_terms.add(term)
    return sorted(key_terms)


def _blocks(rows: DataFrame, key_terms: list[str]) -> DataFrame:
    """Split each ``content`` that contains a key term into blocks of ``lines``.

    The blocks overlap so that every notice fits within one of them.
    """
    text, lines = col("text"), col("lines")
    # Wrap the tokens in an array so that the text is tokenized once rather than once per bigram.
    has_key = exists(
        array(_tokenize(text)), lambda words: _has_any(_extract_terms(words), key_terms)
    )
    starts = sequence(lit(1), size(lines), lit(_BLOCK_LINES))
    parts = transform(
        starts, lambda start: F.slice(lines, start, _BLOCK_LINES + _MAX_LINES - 1)
    )
    # Append the full text of a licence file as an extra single-line block.
    blocks = when(col("content.is_license_file"), array_append(parts, array(text)))
    # This shuffle deduplicates identical files and distributes long files across tasks.
    return (
        rows.filter(has_key)
        .withColumn("lines", split(text, _LINE_OR_SENTENCE_END))
        .select("content", posexplode(blocks.otherwise(parts)).alias("block", "lines"))
        .dropDuplicates(["content", "block"])
    )


def _score_lines(
    blocks: DataFrame, key_terms: list[str], known_terms: list[str], threshold: float
) -> DataFrame:
    """Add per-line ``has_key`` flags and ``surplus`` scores of known versus unknown terms.

    A passage whose scores sum to less than 0 cannot reach ``threshold``. Its squared cosine is at
    most the known terms' share of its squared norm. Terms not in any template have the highest IDF,
    and in units of its square, each distinct one adds at least 1 to the squared norm. A known term
    that occurs n times adds at most (1 + ln n)^2, which is never more than n * 4 / e.

    ``balance`` holds the prefix sums of ``surplus``, starting at 0.
    """

    def hash_unknown_terms(words: Column) -> Column:
        # Hash collisions undercount unknown terms, which can only let more passages through.
        unknown = F.filter(_extract_terms(words), lambda term: ~term.isin(known_terms))
        return array_distinct(transform(unknown, lambda term: F.hash(term)))

    def append_next_word(words: Column, index: Column) -> Column:
        # A bigram may span lines, even with wordless lines in between.
        next_words = array_compact(F.slice("first_words", index + 2, _MAX_LINES - 1))
        return concat(words, F.slice(next_words, 1, 1))

    def score_line(terms: Column, index: Column) -> Column:
        num_known = size(F.filter(terms, lambda term: term.isin(known_terms)))
        # Exclude terms seen in preceding lines, so that no passage counts an unknown term twice.
        lookback = least(index, lit(_MAX_LINES - 1))
        seen = flatten(F.slice("unknown", index - lookback + 1, lookback))
        unknown = get("unknown", index)
        num_new_unknown = size(unknown) - size(array_intersect(seen, unknown))
        return (
            1 - threshold**2
        ) * 4 / math.e * num_known - threshold**2 * num_new_unknown

    def prefix_sum(count: Column) -> Column:
        return aggregate(F.slice("surplus", 1, count), lit(0.0), lambda acc, x: acc + x)

    blocks = with_computed_columns(blocks, words=transform("lines", _tokenize))
    blocks = with_computed_columns(
        blocks,
        first_words=transform("words", lambda words: get(words, 0)),
        unknown=transform("words", hash_unknown_terms),
    )
    blocks = with_computed_columns(
        blocks, terms=transform(transform("words", append_next_word), _extract_terms)
    )
    blocks = with_computed_columns(
        blocks,
        has_key=transform("terms", lambda terms: _has_any(terms, key_terms)),
        surplus=transform("terms", score_line),
    )
    counts = sequence(lit(0), size("lines"))
    return with_computed_columns(blocks, balance=transform(counts, prefix_sum))


def _has_any(terms: Column, search_terms: list[str]) -> Column:
    return exists(terms, lambda term: term.isin(search_terms))


def _tokenize(text: Column) -> Column:
    # Normalize versions so that "GPLv3", "GPL 3" and "GPL-3.0" produce the same tokens.
    normalized = regexp_replace(lower(text), r"v(?=\d)|(?<=\d)\.0\b", " ")
    tokens = regexp_extract_all(normalized, lit(_TOKEN), 0)
    return F.filter(tokens, lambda token: ~token.isin(_STOP_WORDS))


def _extract_terms(words: Column) -> Column:
    bigrams = transform(
        words, lambda word, i: concat(word, lit(" "), get(words, i + 1))
    )
    return concat(words, array_compact(bigrams))


def _term_weights(passages: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each unigram and bigram of a ``passage`` as ``term``, with its sublinear ``tf``."""
    return (
        passages.select(*keys, _tokenize(col("passage")).alias("words"))
        .select(*keys, explode(_extract_terms(col("words"))).alias("term"))
        .groupBy(*keys, "term")
        .agg((1 + log(F.count("*"))).alias("tf"))
    )


def _idf(document_frequency: Column, num_templates: int) -> Column:
    return 1 + log((1 + num_templates) / (1 + document_frequency))


def _build_vocabulary(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each template ``term`` with its ``idf`` and its normalized weight per template."""
    entries = [
        named_struct(license=lit(name), passage=lit(text)) for name, text in templates
    ]
    numbered = spark.tvf.posexplode(array(*entries)).toDF("template", "entry")
    terms = _term_weights(
        numbered.select("template", "entry.*"), ["template", "license"]
    )
    weight = col("tf") * col("idf")
    norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("template")))
    return (
        terms.withColumn(
            "idf", _idf(F.count("*").over(Window.partitionBy("term")), len(templates))
        )
        .withColumn("weight", weight / norm)
        .groupBy("term", "idf")
        .agg(collect_list(struct("template", "license", "weight")).alias("uses"))
    )


def _homographs(templates: Sequence[tuple[str, str]]) -> Column:
    """Return the indices of templates whose acronym counts as an ordinary word in ``passage``."""
    passage = col("passage")
    tokens = regexp_extract_all(lower(passage), lit(_TOKEN), 0)
    has_license_context = col("content.is_license_file") | _has_any(
        tokens, _LICENSE_INTRO_WORDS
    )
    has_exclamation = passage.rlike(r"\p{L}[.,;:?]*!")
    indices = [
        when((has_exclamation | ~passage.contains(text)) & ~has_license_context, index)
        for index, (_, text) in enumerate(templates)
        if text.isalpha() and text.isupper()
    ]
    return array_compact(array(*indices).cast("array<int>"))


def _best_matches(
    passages: DataFrame,
    vocabulary: DataFrame,
    templates: Sequence[tuple[str, str]],
    min_cosine: float,
) -> DataFrame:
    """Return the best ``match`` for each ``content`` that has one."""
    passage_keys = ["content", "number", "homographs"]
    tf_idf = col("tf") * coalesce("idf", _idf(lit(0), len(templates)))
    norm = sqrt(F.sum(tf_idf * tf_idf).over(Window.partitionBy(passage_keys)))
    # Safe to broadcast: the vocabulary comes from the template list and doesn't grow with the data.
    cosines = (
        _term_weights(
            passages.withColumn("homographs", _homographs(templates)), passage_keys
        )
        .join(broadcast(vocabulary), "term", "left")
        .select(*passage_keys, "uses", (tf_idf / norm).alias("value"))
        .select(*passage_keys, "value", inline("uses"))
        .filter(~array_contains("homographs", col("template")))
        .groupBy(*passage_keys, "template", "license")
        .agg(
            F.round(F.sum(col("value") * col("weight")), _COSINE_DIGITS).alias("cosine")
        )
    )
    name, cosine = col("license"), col("cosine")
    match = named_struct(
        grants=name != ALL_RIGHTS_RESERVED, cosine=cosine, license=name
    )
    return (
        cosines.filter(cosine >= min_cosine)
        .groupBy("content")
        .agg(F.max(match).alias("match"))
    )


def _resolve_inherited_licenses(scanned: DataFrame) -> DataFrame:
    """Return each ``directory``'s nearest enclosing licence file match, if any, as ``inherited``."""
    declared = (
        scanned.filter("content.is_license_file")
        .groupBy(col("directory").alias("ancestor"))
        .agg(F.max("own").alias("finding"))
    )
    # A directory is "" or ends in a slash, so "a/b/" has the ancestors "", "a/" and "a/b/".
    parts = split("directory", "/")
    ancestors = transform(
        parts,
        lambda _, depth: array_join(array_append(F.slice(parts, 1, depth), ""), "/"),
    )
    directories = scanned.select("directory").distinct()
    hierarchy = add_partition_salt(
        directories.select("directory", explode(ancestors).alias("ancestor"))
    )
    return (
        attach(hierarchy, declared, ["ancestor"])
        .filter("finding is not null")
        .groupBy("directory")
        .agg(max_by("finding", length("ancestor")).alias("inherited"))
    )
