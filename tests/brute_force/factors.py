import ast
import math
import re
from collections import defaultdict
from datetime import date, timedelta

import regex

from tests.brute_force.basics import CALENDAR, MISSING, number, read, trim

__all__ = [
    "factor_formula_daily",
    "factor_operand_check",
    "factor_period_over_period",
    "factor_year_over_year",
    "factors_on_filled_series",
]

TERM_PATTERN = regex.compile(r"[^-+–*/÷()\x00- ](?:[^-+–*/÷()]|(\((?:[^()]|(?1))*\)))*")
ARITHMETIC_NODES = (
    ast.BinOp,
    ast.UnaryOp,
    ast.Name,
    ast.Load,
    ast.Add,
    ast.Sub,
    ast.Mult,
    ast.Div,
    ast.UAdd,
    ast.USub,
)
PERIOD_MARKERS = (r"\(本期\)", r"\(上期\)")
YEAR_MARKERS = ("[(（]本月[)）]", "[(（]上年同月[)）]")


class Formula:
    """An arithmetic expression parsed with Python's ``ast`` module; ``tree`` is None if it is malformed."""

    def __init__(self, text):
        self.terms = [trim(match[0]) for match in TERM_PATTERN.finditer(text)]
        self.names = {term for term in self.terms if number(term) is None}
        source = TERM_PATTERN.sub(
            lambda match: f" t{self.terms.index(trim(match[0]))} ", text
        )
        try:
            self.tree = ast.parse(
                " ".join(source.replace("÷", "/").replace("–", "-").split()),
                mode="eval",
            ).body
        except SyntaxError:
            self.tree = None
        if self.tree and not all(
            isinstance(node, ARITHMETIC_NODES) for node in ast.walk(self.tree)
        ):
            self.tree = None

    def result(self, values):
        if None in values.values():
            return MISSING
        try:
            return math.floor(self._value(self.tree, values) * 1e6 + 0.5) / 1e6
        except ZeroDivisionError:
            return MISSING

    def _value(self, node, values):
        if isinstance(node, ast.Name):
            term = self.terms[int(node.id[1:])]
            return values[term] if term in self.names else number(term)
        if isinstance(node, ast.UnaryOp):
            return self._value(node.operand, values) * (
                -1 if isinstance(node.op, ast.USub) else 1
            )
        left = self._value(node.left, values)
        right = self._value(node.right, values)
        if isinstance(node.op, ast.Div):
            return left / (right if abs(right) >= 1e-10 else 0)
        return {ast.Add: left + right, ast.Sub: left - right, ast.Mult: left * right}[
            type(node.op)
        ]


def load_formulas(data_dir):
    return dict(
        sorted(
            (row["title_en"], row["formula"]) for row in read(data_dir, "factor_defs")
        )
    )


def load_indicator_values(data_dir):
    """Return {indicator: {ymd: value}} within the calendar range; every known indicator has an entry."""
    values = {}
    for row in read(data_dir, "indicator_series"):
        series = values.setdefault(row["indicator_name"], {})
        ymd = row["ymd"]
        value = row["obs_value"]
        if (
            math.isfinite(value)
            and value != MISSING
            and CALENDAR[0] <= ymd <= CALENDAR[-1]
        ):
            series[ymd] = max(value, series.get(ymd, value))
    return values


def load_plain_formulas(data_dir):
    parsed = {
        title: Formula(text)
        for title, text in load_formulas(data_dir).items()
        if not re.search("[期月]", text)
    }
    return {
        title: formula
        for title, formula in parsed.items()
        if formula.tree and formula.names
    }


def extract_name_before_marker(text, marker):
    match = re.search(marker, text)
    return match and trim(text[: match.start()])


def compute_plain_factors(data_dir, fill):
    values = defaultdict(dict, load_indicator_values(data_dir))
    for title, formula in load_plain_formulas(data_dir).items():
        inputs = dict.fromkeys(formula.names)
        for ymd in CALENDAR:
            inputs = {
                name: values[name].get(ymd, previous if fill else None)
                for name, previous in inputs.items()
            }
            yield title, ymd, formula.result(inputs)


def compute_comparison_factors(data_dir, markers, get_prior_dates):
    values = load_indicator_values(data_dir)
    for title, text in load_formulas(data_dir).items():
        if (name := extract_name_before_marker(text, markers[0])) is None:
            continue
        for marker, placeholder in zip(markers, ("§now", "§then"), strict=True):
            text = re.sub(f"{re.escape(name)} ?{marker}", placeholder, text)
        text = "".join(
            character for character in text if not 0x4E00 <= ord(character) <= 0x9FA5
        )
        formula = Formula(text.replace("−", "-"))
        if formula.tree is None or formula.names - {"§now", "§then"}:
            continue
        series = {ymd: round(value, 10) for ymd, value in values.get(name, {}).items()}
        for ymd in CALENDAR:
            prior_dates = (
                map(str, get_prior_dates(date.fromisoformat(ymd)))
                if ymd in series
                else []
            )
            prior_value = next(
                (series[prior_ymd] for prior_ymd in prior_dates if prior_ymd in series),
                None,
            )
            yield title, ymd, formula.result(
                {"§now": series.get(ymd), "§then": prior_value}
            )


def factor_formula_daily(data_dir):
    return compute_plain_factors(data_dir, fill=False)


def factors_on_filled_series(data_dir):
    return compute_plain_factors(data_dir, fill=True)


def factor_period_over_period(data_dir):
    return compute_comparison_factors(
        data_dir,
        PERIOD_MARKERS,
        lambda day: (day - timedelta(lag) for lag in range(1, 401)),
    )


def factor_year_over_year(data_dir):
    def get_prior_year_dates(day):
        prior_year_date = date(
            day.year - 1, day.month, 28 if (day.month, day.day) == (2, 29) else day.day
        )
        month_dates = (
            prior_year_date.replace(day=1) + timedelta(offset) for offset in range(31)
        )
        return [
            prior_year_date,
            *(candidate for candidate in month_dates if candidate.month == day.month),
        ]

    return compute_comparison_factors(data_dir, YEAR_MARKERS, get_prior_year_dates)


def factor_operand_check(data_dir):
    values = load_indicator_values(data_dir)
    plain_formulas = load_plain_formulas(data_dir)
    for title, text in load_formulas(data_dir).items():
        if "本期" in text:
            kind, names = "period", {
                extract_name_before_marker(text, PERIOD_MARKERS[0])
            }
        elif "本月" in text:
            kind, names = "year", {extract_name_before_marker(text, YEAR_MARKERS[0])}
        else:
            kind, names = "plain", (
                plain_formulas[title].names if title in plain_formulas else set()
            )
        yield from (
            (title, name, kind, name in values, len(values.get(name, {})))
            for name in names - {None}
        )
