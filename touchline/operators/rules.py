"""Event classification rule sets.

A rule set maps a flag name to a boolean ``Column`` over one event row with
its two tag lists.  Three rule sets exist:

* ``current`` - the rules that feed the marts (the default);
* ``draft``   - an alternative that changes the save, possession-loss and
  touch flags;
* ``legacy``  - the prototype's rules: exact tag membership, and a test on a
  missing list is FALSE instead of NULL, so an untagged pass still counts.

Notation in the docstrings: ``T`` is the event type compared ignoring case;
``Q~X`` / ``S~X`` mean some qualifier / statistic-type element contains X
(case-sensitive).  A tag test on a NULL list is NULL, and every flag but the
feed's own touch flag is FALSE unless its test is TRUE.  Flags overlap on
purpose: a punch with an end point is also a clearance.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.tags import tag_contains, tag_member, tag_member_or_false
from touchline.functions.text import failed, is_true, lowered, succeeded, text_has, text_has_any

# Flag names in the order of the event fact's columns.
FACT_FLAGS = [
    "is_save", "is_error", "is_claim", "is_punch", "is_loss_possession", "is_touch",
    "is_aerial", "is_foul", "is_offside", "is_block", "is_clearance", "is_interception",
    "is_tackle", "is_dribble", "is_shot", "is_pass",
]

# Flag names in the order of the prototype's output columns.
LEGACY_FLAGS = [
    "is_shot", "is_pass", "is_dribble", "is_tackle", "is_interception", "is_clearance",
    "is_block", "is_offside", "is_foul", "is_aerial", "is_touch", "is_loss_possession",
    "is_error", "is_save", "is_claim", "is_punch",
]

# Qualifiers marking a pass that is not open play: keeper throws, crosses, throw-ins.
EXCLUDED_PASS_QUALIFIERS = ["KeeperThrow", "Cross", "ThrowIn"]
# Qualifiers of a goalkeeper save.
SAVE_QUALIFIERS = ["KeeperSaveInTheBox", "KeeperSaveObox", "ParriedSafe", "ParriedDanger"]
# Event types that a failed touch must not be to count as a loss of possession.
NOT_LOSS_TYPE_FRAGMENTS = ["takeon", "shot", "aerial", "foul", "tackle", "interception"]


@dataclass(frozen=True)
class EventColumns:
    """Names of the columns the rules read."""

    type: str = "main_type"
    outcome: str = "outcome_type"
    touch: str = "is_touch"
    qualifiers: str = "qualifier_type"
    satisfied: str = "satisfied_types"
    end_x: str = "end_x"
    end_y: str = "end_y"


FACT_COLUMNS = EventColumns()
LEGACY_COLUMNS = EventColumns(type="main_type", outcome="outcomeType", touch="isTouch",
                              end_x="endX", end_y="endY")


def _any(tests: list[Column]) -> Column:
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def _shared_type_flags(c: EventColumns) -> dict[str, Column]:
    """Flags that depend on the event type and outcome only."""
    t = c.type
    return {
        "is_error": text_has(t, "error"),
        "is_claim": text_has(t, "claim"),
        "is_punch": text_has(t, "punch"),
        "is_foul": text_has(t, "foul") & failed(c.outcome),
        "is_offside": text_has(t, "offsidegiven"),
        "is_clearance": (text_has(t, "clearance") | text_has(t, "punch"))
        & (F.col(c.end_x).isNotNull() | F.col(c.end_y).isNotNull()),
        "is_interception": text_has(t, "interception"),
        "is_tackle": text_has(t, "tackle") | text_has(t, "challenge"),
        "is_dribble": text_has(t, "takeon"),
        "is_shot": text_has(t, "shot") | (lowered(t) == "goal"),
    }


def _block_candidate(c: EventColumns) -> Column:
    t = lowered(c.type)
    return ((t.contains("block") | (t == "save") | (t == "clearance"))
            & F.col(c.end_x).isNull() & F.col(c.end_y).isNull())


def current_rules(c: EventColumns = FACT_COLUMNS) -> dict[str, Column]:
    """The rules behind the marts, as raw (three-valued) tests."""
    t = lowered(c.type)
    q, s = c.qualifiers, c.satisfied
    turnover = tag_member(s, "turnover")
    rules = _shared_type_flags(c)
    rules["is_save"] = (t == "save") & _any([tag_contains(q, x) for x in SAVE_QUALIFIERS])
    failed_touch = (F.col(c.touch) & failed(c.outcome) & ~turnover
                    & ~((t == "pass") | (t == "goal"))
                    & ~text_has_any(c.type, NOT_LOSS_TYPE_FRAGMENTS))
    rules["is_loss_possession"] = text_has(c.type, "dispossessed") | turnover | failed_touch
    rules["is_touch"] = F.col(c.touch)
    rules["is_aerial"] = succeeded(c.outcome) & (
        text_has(c.type, "aerial") | (text_has(c.type, "foul") & tag_contains(q, "AerialFoul")))
    keeper_save = _any([tag_contains(q, "KeeperSaveInTheBox"), tag_contains(s, "KeeperSaveInTheBox"),
                        tag_contains(q, "KeeperSaveObox"), tag_contains(s, "KeeperSaveObox"),
                        tag_contains(q, "Hands")])
    rules["is_block"] = _block_candidate(c) & ~((t == "save") & keeper_save)
    rules["is_pass"] = (t == "pass") & ~_any([tag_contains(q, x) for x in EXCLUDED_PASS_QUALIFIERS])
    return rules


def draft_rules(c: EventColumns = FACT_COLUMNS) -> dict[str, Column]:
    """The draft alternative: save, possession loss and touch differ."""
    t = lowered(c.type)
    q, s = c.qualifiers, c.satisfied
    rules = current_rules(c)
    rules["is_save"] = (t == "save") & (
        tag_contains(q, "KeeperSaveInTheBox") | tag_contains(q, "KeeperSaveObox")
        | (tag_contains(q, "ParriedSafe") & tag_contains(q, "Hands")))
    rules["is_loss_possession"] = text_has(c.type, "dispossessed") | tag_contains(s, "turnover")
    rules["is_touch"] = tag_contains(s, "touches")
    return rules


def legacy_rules(c: EventColumns = LEGACY_COLUMNS) -> dict[str, Column]:
    """The prototype's rules: exact membership; a missing list tests FALSE."""
    t = lowered(c.type)
    q, s = c.qualifiers, c.satisfied

    def has(arr: str, x: str) -> Column:
        return tag_member_or_false(arr, x)

    rules = _shared_type_flags(c)
    rules["is_save"] = (t == "save") & (
        has(q, "KeeperSaveInTheBox") | has(q, "KeeperSaveObox")
        | (has(q, "ParriedSafe") & has(q, "Hands")))
    rules["is_loss_possession"] = text_has(c.type, "dispossessed") | has(s, "turnover")
    rules["is_touch"] = has(s, "touches")
    rules["is_aerial"] = succeeded(c.outcome) & (
        text_has(c.type, "aerial") | (text_has(c.type, "foul") & has(q, "AerialFoul")))
    keeper_save = _any([has(q, "KeeperSaveInTheBox"), has(s, "KeeperSaveInTheBox"),
                        has(q, "KeeperSaveObox"), has(s, "KeeperSaveObox"), has(q, "Hands")])
    rules["is_block"] = _block_candidate(c) & ~((t == "save") & keeper_save)
    rules["is_pass"] = (t == "pass") & ~_any([has(q, x) for x in EXCLUDED_PASS_QUALIFIERS])
    return rules


RULE_SETS = {"current": current_rules, "draft": draft_rules, "legacy": legacy_rules}


def flag_columns(rules: dict[str, Column], order: list[str],
                 keep_null: tuple[str, ...] = ()) -> list[Column]:
    """Final flag columns in ``order``: FALSE unless TRUE, except ``keep_null``."""
    out = []
    for name in order:
        col = rules[name] if name in keep_null else is_true(rules[name])
        out.append(col.alias(name))
    return out


def fact_flag_columns(rule_set: str = "current") -> list[Column]:
    """The sixteen fact flags of a rule set, in fact column order.

    Under ``current`` the feed's own touch flag passes through, NULL kept.
    """
    rules = RULE_SETS[rule_set](FACT_COLUMNS)
    keep = ("is_touch",) if rule_set == "current" else ()
    return flag_columns(rules, FACT_FLAGS, keep_null=keep)
