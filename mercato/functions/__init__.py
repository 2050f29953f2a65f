"""Column expressions shared by the jobs (all built-in Spark functions)."""

from mercato.functions.columns import (days_between, hours_between, is_late, late_flag,
                                       most_frequent, month_start, money_sum, safe_divide,
                                       weekday_name)

__all__ = ["days_between", "hours_between", "is_late", "late_flag", "most_frequent",
           "month_start", "money_sum", "safe_divide", "weekday_name"]
