"""Fixed-layout text lines of the ranking and store reports.

Layouts, where n is the length of the key and p the profit with two decimals
(a negative count of spaces means none):

* store ranking: ``ss_store_sk_`` key, 11-n spaces, ``|``, 9-n spaces, TAB, total
* item ranking:  ``ss_item_sk_`` key, 13-n spaces, ``|``, 9-n spaces, TAB, quantity
* day ranking:   ``ss_sold_date_sk_`` key, 11-n spaces, ``|``, 9-n spaces, TAB, total
* store report:  key, TAB, ``|``, 4 spaces, p, 1+16-len(p) spaces, ``|``, 2 spaces, employees
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label and key width of each ranking's line: the label precedes the key,
# the width is the column the '|' is padded to.
RANKING_LAYOUTS = {
    "store": ("ss_store_sk_", 11),
    "item": ("ss_item_sk_", 13),
    "day": ("ss_sold_date_sk_", 11),
}


def spaces(count: Column) -> Column:
    """``count`` spaces; none when the count is zero or negative."""
    return F.repeat(F.lit(" "), F.greatest(count, F.lit(0)))


def ranking_line(kind: str, key: Column, total: Column) -> Column:
    """A ranking report line for a key and its already formatted total text."""
    label, width = RANKING_LAYOUTS[kind]
    key_text = key.cast("string")
    n = F.length(key_text)
    return F.concat(F.lit(label), key_text, spaces(F.lit(width) - n), F.lit("|"),
                    spaces(F.lit(9) - n), F.lit("\t"), total)


def store_line(key: Column, profit: Column, employees: Column) -> Column:
    """A store report line: key, profit with two decimals and employees."""
    p = profit.cast("decimal(28,2)").cast("string")
    return F.concat(key.cast("string"), F.lit("\t|"), spaces(F.lit(4)), p, F.lit(" "),
                    spaces(F.lit(16) - F.length(p)), F.lit("|"), spaces(F.lit(2)),
                    employees.cast("string"))
