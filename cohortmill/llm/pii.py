"""PII detection with weak supervision (Ratner et al., 2016), using only built-in Spark functions.

Four base entity types are detected by deterministic rules. The others, such as names and keys, have neither
reliable rules nor labels. Regex, gazetteer and context labelers vote on high-recall candidates.
Expectation-maximisation (Dawid and Skene, 1979) estimates each labeler's reliability from their agreement and
turns the votes into soft labels. These train a logistic span classifier, which also uses a span's shape and the
words in and around it, so it can accept spans on which every labeler abstains.

No Python runs on the executors, and neither detection nor redaction requires a shuffle.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    concat,
    conv,
    create_map,
    exp,
    forall,
    format_string,
    get,
    inline_outer,
    length,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sequence,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    upper,
    when,
    xxhash64,
)

from cohortmill.llm.pii_labelers import KINDS, Cues, EntityType
from cohortmill.llm.text_spans import (
    let,
    find_matches,
    replace_spans,
    drop_nested_spans,
)
from cohortmill.sources.scratch import materialize

LABELERS = ("regex", "gazetteer", "context")

# Vote symbols: negative, abstain and positive.
VOTES = "-0+"

_NUM_HASH_FEATURES = 1 << 14

# The prior odds multiplier per positive vote, and the pseudocount for additive smoothing.
_PRIOR_VOTE_ODDS = 9.0
_SMOOTHING = 0.1

# Fixed intercept: the log odds of a span with no learned features.
_BIAS = -2.0


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, pos: Column) -> Column:
            digit = F.ascii(substr(digits, -pos, lit(1))) - ord("0")
            return acc + when(pos % 2 == 1, digit).when(
                digit > 4, 2 * digit - 9
            ).otherwise(2 * digit)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(12, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_ipv4_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


# The pattern and validator for each base entity type. A pattern is tried only at the start of a run of its leading
# characters or at the end of the previous match, and it never backtracks, so long runs take linear time.
BASE_KINDS: dict[str, tuple[str, Callable[[Column], Column]]] = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    "ip": (r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ipv4_address),
    "card": (r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
    ),
}


@dataclass(frozen=True)
class LabelerReliability:
    """The fitted label model for one entity type.

    ``share`` is the positive class prior. ``votes[labeler, label, vote]`` is the probability of each of the
    ``VOTES`` given the true label.
    """

    share: float
    votes: np.ndarray

    def posterior(self, vote_patterns: Sequence[str]) -> np.ndarray:
        """Return the probability that a span is PII for each vote pattern, e.g. ``+0-``; 0 if no vote is positive."""
        encoded = _encode_votes(vote_patterns)
        joint = self.votes[np.arange(len(LABELERS)), :, encoded].prod(axis=1) * [
            1 - self.share,
            self.share,
        ]
        return np.where(
            (encoded == VOTES.index("+")).any(axis=1),
            joint[:, 1] / joint.sum(axis=1),
            0,
        )


@dataclass(frozen=True)
class SpanModel:
    """The entity types to detect, their labelers' ``reliabilities``, and the classifier's hashed feature ``weights``."""

    kinds: Sequence[EntityType]
    reliabilities: Mapping[str, LabelerReliability]
    weights: np.ndarray


def train(
    docs: DataFrame,
    kinds: Sequence[EntityType] = KINDS,
    text_col: str = "text",
    max_examples: int = 20_000,
) -> SpanModel:
    """Train a span model on unlabelled candidates from the full text of every document.

    Labeler reliability is estimated on all candidates, which Spark aggregates to a count per entity type and vote
    pattern. The classifier is fitted on at most ``max_examples`` candidates, sampled evenly from those strata.
    Candidates are deduplicated by context, so duplicate rows have no effect. Input that is empty or has no
    candidates yields a model that detects only the base entity types.
    """
    candidates = docs.select(
        inline_outer(_extract_candidates(docs[text_col], kinds))
    ).filter("kind IS NOT NULL")
    examples = materialize(candidates.select("kind", "ballot", "features").distinct())
    counts = {
        (kind, votes): n
        for kind, votes, n in sorted(
            examples.groupBy("kind", "ballot").count().collect()
        )
    }
    if not counts:
        return SpanModel(kinds, {}, np.zeros(_NUM_HASH_FEATURES))

    reliabilities, labels = {}, {}
    for kind in {kind for kind, _ in counts}:
        vote_counts = {
            votes: n for (group_kind, votes), n in counts.items() if group_kind == kind
        }
        reliabilities[kind] = estimate_reliability(vote_counts)
        labels |= {
            (kind, votes): p
            for votes, p in zip(
                vote_counts, reliabilities[kind].posterior(list(vote_counts))
            )
        }

    quota = max(max_examples // len(counts), 1)
    stratum_sizes = create_map(
        *(lit(part) for stratum, n in counts.items() for part in ("".join(stratum), n))
    )
    rank = pmod(xxhash64("features"), stratum_sizes[concat("kind", "ballot")])
    sample = (
        examples.filter(rank < quota)
        .orderBy(rank, *examples.columns)
        .limit(max_examples)
    )
    rows = sample.withColumn(
        "voted", _extract_vote_features(col("kind"), col("ballot"))
    ).collect()
    # Also include each example without its vote features, or the classifier would only learn to copy the votes.
    features = [row.features + row.voted for row in rows] + [
        row.features for row in rows
    ]
    soft_labels = np.tile([labels[row.kind, row.ballot] for row in rows], 2)
    sample_weights = np.tile(
        [max(counts[row.kind, row.ballot] / quota, 1) for row in rows], 2
    )
    return SpanModel(kinds, reliabilities, _fit(features, soft_labels, sample_weights))


def find(
    docs: DataFrame, model: SpanModel, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Add or replace a ``spans`` column of detected PII, with ``kind``, ``start``, ``end`` and ``probability``.

    Offsets are in code points, and ``end`` is exclusive. Spans are sorted by ``start``, with ties broken by entity
    type order, base types first. Every base span is kept, with probability 1. The classifier adds spans that meet
    ``threshold`` and are not nested in an earlier span.

    Texts of any length are searched in full, and null or empty texts have no spans. Duplicate rows get the same
    spans, and empty input gives empty output.
    """
    return docs.withColumn("spans", _detect_spans(docs[text_col], model, threshold))


def redact(
    docs: DataFrame, model: SpanModel, text_col: str = "text", threshold: float = 0.5
) -> DataFrame:
    """Replace each span detected by ``find`` with a placeholder for its type, such as ``[EMAIL]``.

    Overlapping spans share one placeholder, and null text stays null.
    """

    def mask_spans(spans: Column) -> Column:
        return replace_spans(
            docs[text_col],
            spans,
            lambda span: format_string("[%s]", upper(span["kind"])),
        )

    return docs.withColumn(
        text_col, let(_detect_spans(docs[text_col], model, threshold), mask_spans)
    )


def estimate_reliability(
    counts: Mapping[str, int], trust: float = 0.25, num_iterations: int = 200
) -> LabelerReliability:
    """Fit a label model to vote pattern counts by expectation-maximisation, assuming independent labeler errors.

    Labelers that rarely overlap give little evidence about each other. The prior therefore assumes the votes are
    reliable, and ``trust`` is its weight relative to the data.
    """
    vote_patterns = list(counts)
    n = np.array(list(counts.values()), float)
    one_hot = np.eye(len(VOTES))[_encode_votes(vote_patterns)]
    posterior = prior = one_hot[:, :, 2].any(axis=1) / (
        1 + _PRIOR_VOTE_ODDS ** (one_hot[:, :, 0] - one_hot[:, :, 2]).sum(axis=1)
    )
    for _ in range(num_iterations):
        positive_prob = (posterior + trust * prior) / (1 + trust)
        class_counts = np.column_stack([n * (1 - positive_prob), n * positive_prob])
        vote_counts = np.einsum("blv,bt->ltv", one_hot, class_counts) + _SMOOTHING
        model = LabelerReliability(
            class_counts[:, 1].sum() / n.sum(),
            vote_counts / vote_counts.sum(axis=2, keepdims=True),
        )
        posterior = model.posterior(vote_patterns)
    return model


def _detect_spans(text: Column, model: SpanModel, threshold: float) -> Column:
    kind_names = lit([*BASE_KINDS, *(kind.name for kind in model.kinds)])
    # Embed the weights in the query plan as one binary literal of 16-bit fixed-point numbers, indexed by offset.
    packed_weights = lit(
        np.clip(np.rint((model.weights + 32) * 1024), 0, 0xFFFF).astype(">u2").tobytes()
    )

    def get_weight(index: Column) -> Column:
        return (
            conv(F.hex(substr(packed_weights, 2 * index + 1, lit(2))), 16, 10).cast(
                "double"
            )
            / 1024
            - 32
        )

    def score(candidate: Column) -> Column:
        features = concat(
            candidate["features"],
            _extract_vote_features(candidate["kind"], candidate["ballot"]),
        )
        logit = aggregate(
            features, lit(_BIAS), lambda acc, index: acc + get_weight(index)
        )
        return _build_span(
            candidate,
            array_position(kind_names, candidate["kind"]) - 1,
            1 / (1 + exp(-logit)),
        )

    def format_span(span: Column) -> Column:
        return struct(
            kind_names[span["rank"]].alias("kind"),
            *(span[n].alias(n) for n in ("start", "end", "probability")),
        )

    predicted = F.filter(
        transform(_extract_candidates(text, model.kinds), score),
        lambda span: span["probability"] >= threshold,
    )
    spans = sort_array(concat(_detect_base_spans(text), predicted))
    return transform(
        drop_nested_spans(spans, lambda span: span["rank"] < len(BASE_KINDS)),
        format_span,
    )


def _encode_votes(vote_patterns: Sequence[str]) -> np.ndarray:
    return np.array([[VOTES.index(vote) for vote in votes] for votes in vote_patterns])


def _fit(
    examples: list[list[int]],
    soft_labels: np.ndarray,
    sample_weights: np.ndarray,
    num_iterations: int = 300,
) -> np.ndarray:
    """Fit a logistic regression on soft labels using AdaGrad with light L2 regularisation."""
    feature_indices = np.array(
        [index for example in examples for index in example], np.int64
    )
    example_indices = np.repeat(
        np.arange(len(examples)), np.fromiter(map(len, examples), np.int64)
    )
    weights = np.zeros(_NUM_HASH_FEATURES)
    squared_grad_sum = np.ones(_NUM_HASH_FEATURES)
    for _ in range(num_iterations):
        logits = _BIAS + np.bincount(
            example_indices, weights[feature_indices], len(examples)
        )
        errors = sample_weights * (0.5 + 0.5 * np.tanh(logits / 2) - soft_labels)
        gradient = (
            np.bincount(feature_indices, errors[example_indices], _NUM_HASH_FEATURES)
            + 0.5 * weights
        )
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return weights


def _build_span(match: Column, rank: Column, probability: Column) -> Column:
    """Build a span struct that sorts by start offset, then by entity type rank."""
    fields = {
        "start": match["start"],
        "rank": rank.cast("int"),
        "end": match["end"],
        "probability": probability,
    }
    return struct(*(value.alias(name) for name, value in fields.items()))


def _null_if_no_digits(text: Column) -> Column:
    return when(text.rlike("[0-9]"), text)


def _detect_base_spans(text: Column) -> Column:
    def detect_kind(rank: int, kind: str, numeric_text: Column) -> Column:
        pattern, is_valid = BASE_KINDS[kind]
        matches = find_matches(
            when(text.contains("@"), text) if kind == "email" else numeric_text, pattern
        )
        valid_matches = F.filter(matches, lambda match: is_valid(match["value"]))
        return transform(
            valid_matches, lambda match: _build_span(match, lit(rank), lit(1.0))
        )

    return let(
        _null_if_no_digits(text),
        lambda numeric_text: concat(
            *(detect_kind(*entry, numeric_text) for entry in enumerate(BASE_KINDS))
        ),
    )


def _extract_candidates(text: Column, kinds: Sequence[EntityType]) -> Column:
    """Return each candidate's ``kind``, ``start``, ``end``, vote pattern (``ballot``) and hashed ``features``."""

    def tokenize(value: Column) -> Column:
        return regexp_extract_all(lower(value), lit(r"\p{L}+|\d+"), 0)

    def tokenize_match(match: Column) -> Column:
        before = F.slice(reverse(tokenize(match["before"])), 1, 3)
        after = F.slice(tokenize(match["after"]), 1, 1)
        fields = (match[name].alias(name) for name in ("start", "end", "value"))
        return struct(
            *fields,
            tokenize(match["value"]).alias("within"),
            before.alias("before"),
            after.alias("after"),
        )

    def find_and_label(kind: EntityType, numeric_text: Column) -> Column:
        matches = transform(
            find_matches(numeric_text if kind.numeric else text, kind.candidates),
            tokenize_match,
        )
        return transform(
            matches,
            lambda match: struct(
                lit(kind.name).alias("kind"),
                _apply_labelers(kind, match),
                match.alias("match"),
            ),
        )

    def featurize(candidate: Column) -> Column:
        kind = candidate["kind"]
        match = candidate["match"]
        offsets = (match[name].alias(name) for name in ("start", "end"))
        return struct(
            kind.alias("kind"),
            *offsets,
            candidate["ballot"].alias("ballot"),
            _extract_span_features(kind, match),
        )

    candidates = let(
        _null_if_no_digits(text),
        lambda numeric_text: concat(
            *(find_and_label(kind, numeric_text) for kind in kinds)
        ),
    )
    return transform(candidates, featurize)


def _apply_labelers(kind: EntityType, match: Column) -> Column:
    def vote(cues: Cues, matches_cue: Callable[[str], Column]) -> Column:
        positive, negative = (
            matches_cue(cue).cast("int") if cue else lit(0)
            for cue in (cues.yes, cues.no)
        )
        return substr(lit(VOTES), 2 + positive - negative, lit(1))

    return concat(
        vote(kind.regex, lambda pattern: match["value"].rlike(rf"\A(?:{pattern})\z")),
        vote(
            kind.gazetteer,
            lambda words: arrays_overlap(match["within"], split(lit(words), " ")),
        ),
        vote(
            kind.context,
            lambda words: arrays_overlap(match["before"], split(lit(words), " ")),
        ),
    ).alias("ballot")


def _cell(*parts: Column | str) -> Column:
    return pmod(F.hash(*map(lit, parts)), _NUM_HASH_FEATURES)


def _extract_span_features(kind: Column, match: Column) -> Column:
    shape = match["value"]
    for pattern, symbol in ((r"\p{Ll}+", "a"), (r"\p{Lu}+", "A"), (r"\d", "9")):
        shape = regexp_replace(shape, pattern, symbol)

    def hash_tokens(field: str) -> Column:
        return transform(
            array_distinct(match[field]), lambda token: _cell(kind, field, token)
        )

    base_features = (
        _cell(kind),
        _cell(kind, "shape", shape),
        _cell(kind, "last", get(match["before"], 0)),
    )
    return concat(
        array(*base_features), *map(hash_tokens, ("within", "before", "after"))
    ).alias("features")


def _extract_vote_features(kind: Column, vote_pattern: Column) -> Column:
    """Return hashed feature indices for each vote and for the combined vote pattern, skipping abstentions."""
    votes = {
        name: substring(vote_pattern, pos, 1) for pos, name in enumerate(LABELERS, 1)
    } | {"ballot": vote_pattern}
    feature_indices = (
        when(vote.rlike("[^0]"), _cell(kind, name, vote))
        for name, vote in votes.items()
    )
    return array_compact(array(*feature_indices))
