"""Invented fund reports in published files, for tests of the loads."""

import datetime as dt

from pyspark.sql import functions as F

from fundlake.contracts import FUND_DAILY

FILES = ("fetch_id long, url string, etag string, last_modified timestamp, size_bytes long, bytes_received long, "
         "sha256 string, fetched_at timestamp, members array<string>, header string")
LINES = "sha256 string, line_no long, line string"
FUND = "11.111.111/0001-11"


def line(day, quota="1.5", cnpj=FUND, kind="FI", assets="100"):
    return f"{kind};{cnpj};{day};{assets};{quota};{assets};3;1;7"


def day(number):
    return dt.datetime(2024, 1, number, 8, tzinfo=dt.UTC)


def published(spark, *downloads):
    """The download log and the lines of (period, content name, day fetched, lines), in this order."""
    files, lines = [], {}
    for i, (period, content, fetched, text) in enumerate(downloads, 1):
        name = f"inf_diario_fi_{period}"
        url = f"https://example.net/s000/{name}.zip"
        files.append((i, url, f"etag-{i}", day(fetched), 9, 9, content, day(fetched), [f"{name}.csv"], FUND_DAILY.header_text(1)))
        lines[content] = text
    rows = [(content, n, t) for content, text in lines.items() for n, t in enumerate(text, 2)]
    return spark.createDataFrame(files, FILES), spark.createDataFrame(rows, LINES)


def counted(rows, column):
    """The same rows, and a counter of how many of them are computed, each time anew."""
    seen = rows.sparkSession.sparkContext.accumulator(0)

    def passes(_):
        seen.add(1)
        return True

    return rows.where(F.udf(passes, "boolean")(column)), seen
