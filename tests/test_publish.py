import os
import tempfile

import pytest
from golden import BALANCE_LINES, COMPAT_REPORT, FLOW_LINES

from perfledger.__main__ import main

# Made-up malformed lines mixed into the golden feeds.
BAD_BALANCES = ["customer_id,account,holding,balance_date,currency,amount", "c99,a,x,2024-02-30,x,1"]
BAD_FLOWS = [None, "c98,a,2024-01-02,x,x,n/a"]


def _names(root):
    return sorted(n for n in os.listdir(root) if not n.startswith("."))


def _folder_lines(root, name):
    lines = []
    for part in sorted(p for p in os.listdir(os.path.join(root, name)) if p.startswith("part-")):
        with open(os.path.join(root, name, part), encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    return lines


def _text_file(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as out:
        out.writelines(line + "\n" for line in lines)
    return path


def test_command_publishes_text_from_a_file_and_a_folder(spark):
    parent = tempfile.mkdtemp()
    balances = _text_file(parent, "balances.txt", BALANCE_LINES)
    flows = os.path.join(parent, "flows")
    os.mkdir(flows)
    _text_file(flows, "late.txt", FLOW_LINES[5:])
    _text_file(flows, "early.txt", FLOW_LINES[:5])
    root = os.path.join(parent, "out")
    main([balances, flows, root])
    assert _names(root) == ["daily_balances", "daily_flows", "flow_totals", "periods", "report"]
    assert _folder_lines(root, "report") == COMPAT_REPORT
    with pytest.raises(FileExistsError):
        main([balances, flows, root])
