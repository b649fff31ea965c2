"""Column expressions: codes, amounts, date labels, bands and seeded draws."""

from .expressions import (
    amount, canon, date_literal, day_diff, delay_class, delivery_delay, grade_label,
    in_period, is_answer, month_label, month_name, nps_class, nps_value, quarter_label,
    quarter_range, semester_label, ts_literal, weekday_name, year_range,
)

__all__ = [
    "amount", "canon", "date_literal", "day_diff", "delay_class", "delivery_delay",
    "grade_label", "in_period", "is_answer", "month_label", "month_name", "nps_class",
    "nps_value", "quarter_label", "quarter_range", "semester_label", "ts_literal",
    "weekday_name", "year_range",
]
