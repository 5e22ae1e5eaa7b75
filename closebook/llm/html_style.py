"""Resolve the CSS cascade for the properties that control visibility: ``display`` and ``visibility``.

Declarations are ranked by importance, then inline origin, then specificity, then source order. Some rules depend on
state that a stored page doesn't have, such as viewport width or hover, or use unsupported selectors. Such a rule is
applied if it shows content and ignored if it hides content, so text is preserved in ambiguous cases.
"""

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import NamedTuple

HIDDEN_STYLE_VALUES = {"display": ("none",), "visibility": ("hidden", "collapse")}
NEVER, MAYBE, ALWAYS = range(3)

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"""((?:[^{}"']++|"[^"\n]*+"?|'[^'\n]*+'?)*+)([{}]|\Z)""")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility)\s*+:\s*+([\w-]++)[^;!]*+(!\s*+important)?",
    re.IGNORECASE,
)
_BRACKETED = r"\[[^\]]*+\]?|\((?:[^()]++|\([^()]*+\)?)*+\)?"
_SELECTOR = re.compile(rf"(?:{_BRACKETED}|[^,\[(])++")
_COMPOUND_SELECTOR = re.compile(rf"([\s>+~]*+)((?:\\.|{_BRACKETED}|[^\s>+~\[(])*+)")
_SIMPLE_SELECTOR = re.compile(
    rf"(::?|[.#]?)((?:[\w-]|\\.)++|\*)|{_BRACKETED}|.", re.DOTALL
)
_ATTRIBUTE_SELECTOR = re.compile(
    r"""\[\s*+([\w-]++)\s*+(?:(=)\s*+["']?([^"'\]]*+)["']?)?\]"""
)
_PSEUDO_ELEMENT = re.compile(r"::|:(?:before|after|first-line|first-letter)\b")

# Pairs of (rule index, number of selector steps matched).
PartialMatches = frozenset[tuple[int, int]]


class MatchContext(NamedTuple):
    """Partial selector matches of an element and its ancestors, for all descendants and for direct children only."""

    descendants: PartialMatches = frozenset()
    children: PartialMatches = frozenset()


class _SelectorStep(NamedTuple):
    """The features an element must have, and whether it must be a direct child of the previous step's match."""

    features: frozenset[str]
    is_child: bool


class Styles:
    """A page's CSS rules, built from (media, stylesheet) pairs. Elements are matched from the root down."""

    def __init__(self, stylesheets: Iterable[tuple[str, str]]):
        self._rules: list[tuple[list[_SelectorStep], list[tuple]]] = []
        self._steps_by_feature = defaultdict(list)
        for media, stylesheet in stylesheets:
            for selectors, body, applicability in _rules(
                stylesheet, _media_applies(media)
            ):
                declarations = _parse_declarations(body)
                for selector in _SELECTOR.findall(selectors) if declarations else ():
                    self._add(selector.strip(), declarations, applicability)

    def of(
        self, tag: str, attributes: dict[str, str], parent: MatchContext
    ) -> tuple[dict[str, str], MatchContext]:
        """Return an element's declared display and visibility, if any, and the match context for its children."""
        if not self._rules and "style" not in attributes:
            return {}, parent
        matched = [
            (is_important, 1, *rest)
            for is_important, *rest in _parse_declarations(attributes.get("style", ""))
        ]
        features = _extract_features(tag, attributes)
        next_matches = (set(), set())
        for rule_idx, step_idx in (
            step
            for feature in features
            for step in self._steps_by_feature.get(feature, ())
        ):
            steps, declarations = self._rules[rule_idx]
            if steps[step_idx].features <= features and (
                step_idx == 0
                or (rule_idx, step_idx) in parent[steps[step_idx].is_child]
            ):
                if step_idx + 1 == len(steps):
                    matched += declarations
                else:
                    next_matches[steps[step_idx + 1].is_child].add(
                        (rule_idx, step_idx + 1)
                    )
        descendants = (
            parent.descendants
            if next_matches[0] <= parent.descendants
            else parent.descendants | next_matches[0]
        )
        return {name: value for *_, name, value in sorted(matched)}, MatchContext(
            descendants, frozenset(next_matches[1])
        )

    def _add(
        self, selector: str, declarations: list[tuple], applicability: int
    ) -> None:
        steps, specificity, is_exact = _parse_selector(selector)
        rule_idx = len(self._rules)
        is_certain = is_exact and applicability == ALWAYS
        ranked = [
            (is_important, 0, specificity, rule_idx, position, name, value)
            for is_important, position, name, value in declarations
            if is_certain or value not in HIDDEN_STYLE_VALUES[name]
        ]
        if ranked and not _PSEUDO_ELEMENT.search(selector):
            self._rules.append((steps, ranked))
            for step_idx, step in enumerate(steps):
                # IDs sort before classes and classes before tags, so the minimum is likely the most selective feature.
                self._steps_by_feature[min(step.features - {"*"}, default="*")].append(
                    (rule_idx, step_idx)
                )


def _extract_features(tag: str, attributes: dict[str, str]) -> set[str]:
    classes = (f".{name}" for name in attributes.get("class", "").split())
    attribute_features = (
        feature
        for name, value in attributes.items()
        for feature in (f"[{name}", f"[{name}={value}")
    )
    return {"*", tag, f"#{attributes.get('id', '')}", *classes, *attribute_features}


def _parse_declarations(body: str) -> list[tuple[bool, int, str, str]]:
    """Return (is_important, position, property, value) for each display or visibility declaration."""
    matches = enumerate(_DECLARATION.findall(body))
    return [
        (bool(important), position, name.lower(), value.lower())
        for position, (name, value, important) in matches
    ]


def _media_applies(queries: str) -> int:
    """Return whether a media query list applies to a screen: NEVER, MAYBE or ALWAYS."""

    def evaluate_query(query: str) -> int:
        negation, media_type, rest = re.fullmatch(
            r"\s*(?:only\s+)?(not\s+)?(\w*)\s*(.*)", query.lower(), re.DOTALL
        ).groups()
        applicability = (
            NEVER
            if media_type not in ("", "all", "screen")
            else MAYBE if rest else ALWAYS
        )
        return ALWAYS - applicability if negation else applicability

    return max(map(evaluate_query, queries.split(",")))


def _rules(stylesheet: str, applicability: int) -> Iterator[tuple[str, str, int]]:
    """Yield (selectors, declarations, applicability) for each rule that may apply."""
    stack = [("", applicability)]
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", stylesheet)):
        (selectors, applicability), (body, _, prelude) = stack[-1], (
            text.rpartition(";") if brace == "{" else (text, "", "")
        )
        if selectors and applicability:
            yield selectors, body, applicability
        if (prelude := prelude.strip()).startswith("@"):
            keyword, condition = re.match(
                r"@([\w-]*)(.*)", prelude.lower(), re.DOTALL
            ).groups()
            at_rules = {
                "media": _media_applies(condition),
                "layer": MAYBE,
                "supports": MAYBE,
                "container": MAYBE,
            }
            stack.append((selectors, min(applicability, at_rules.get(keyword, NEVER))))
        elif brace == "{":
            stack.append(
                (prelude, min(applicability, MAYBE) if selectors else applicability)
            )
        elif len(stack) > 1:
            stack.pop()


def _parse_selector(
    selector: str,
) -> tuple[list[_SelectorStep], tuple[int, int, int], bool]:
    """Return a selector's steps, its specificity, and whether the steps are exact rather than matching a superset."""
    steps, kinds, is_exact = [], [], True
    for combinator, compound in filter(any, _COMPOUND_SELECTOR.findall(selector)):
        features = set()
        for simple in _SIMPLE_SELECTOR.finditer(compound):
            kinds.append("*" if simple[2] == "*" else simple[1])
            if attribute_match := _ATTRIBUTE_SELECTOR.fullmatch(simple[0]):
                features.add(
                    f"[{attribute_match[1].lower()}{attribute_match[2] or ''}{attribute_match[3] or ''}"
                )
            elif simple[1] in ("", ".", "#"):
                features.add(
                    simple[0].replace("\\", "") if simple[1] else simple[0].lower()
                )
            else:
                is_exact = False
        if not compound or combinator.strip() not in ("", ">"):
            steps, is_exact = [], False
        steps.append(_SelectorStep(frozenset(features), ">" in combinator))
    id_count, tag_count = kinds.count("#"), kinds.count("")
    return (
        steps,
        (id_count, len(kinds) - id_count - tag_count - kinds.count("*"), tag_count),
        is_exact,
    )
