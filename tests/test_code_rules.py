"""The library keeps work on executors: no driver-side collection or row-at-a-time UDFs."""

import pathlib
import re

import chainlens

FORBIDDEN = {
    r"\.collect\(": "collects rows to the driver",
    r"\.toPandas\(": "collects rows to the driver",
    r"\.toArrow\(": "collects rows to the driver",
    r"\.first\(\)|\.take\(|\.head\(": "brings rows to the driver",
    r"localCheckpoint": "loses data with an executor; use checkpoint()",
    r"crossJoin": "builds all pairs",
    r"F\.udf\(|@udf\b|\.rdd\b": "row-at-a-time Python or RDD code",
}

# Reads a result only up to the number of rows that its caller states.
BOUNDED_READS = "llm/bounded.py"


def test_library_has_no_driver_side_row_handling():
    root = pathlib.Path(chainlens.__file__).parent
    problems = []
    for path in root.rglob("*.py"):
        text = path.read_text()
        for pattern, why in FORBIDDEN.items():
            if pattern == r"\.toArrow\(" and path.relative_to(root).as_posix() == BOUNDED_READS:
                continue
            for match in re.finditer(pattern, text):
                line = text.count("\n", 0, match.start()) + 1
                problems.append(f"{path.relative_to(root)}:{line}: {why}")
    assert problems == []
