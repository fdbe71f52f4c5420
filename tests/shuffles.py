"""What the plans of a job shuffle."""

import re
from contextlib import redirect_stdout
from io import StringIO


def get_query_plan(frame):
    with redirect_stdout(StringIO()) as text:
        frame.explain()
    return text.getvalue()


def shuffles_above(frame, source):
    """For each scan whose description holds ``source``, the shuffles that its rows go through."""
    ancestors, found = [], []
    for line in get_query_plan(frame).splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        ancestors = [
            *((level, node) for level, node in ancestors if level < depth),
            (depth, line[depth:]),
        ]
        if source in line and re.search("Scan|Range", line):
            found.append([node for _, node in ancestors if node.startswith("Exchange")])
    return found
