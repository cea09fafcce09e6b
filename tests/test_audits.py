"""Test audits that cannot be expressed in SQL against plain Python. All names and configs are synthetic."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import product

from starload import Extracts
from starload.audits.feeds import validate_task_configs
from starload.audits.staging import find_duplicate_customers
from starload.audits.warehouse import find_unmatched_facts
from starload.model import DIM_STORE, MASTER_FEED
from starload.operators.constraints import find_json_violations
from starload.plans.star import load_sale_star
from tests.brute_force import reference_json_type
from tests.builders import (
    NIGHT_1,
    make_dimension_rows,
    read_rows,
    records,
    make_staged_sale,
)


def test_duplicate_customer_matching_normalizes_case_and_whitespace(extracts):
    first_names = [
        "Ann Lu",
        " ann\t\xa0LU ",
        "Ann\nLu",
        "AnnLu",
        "",
        "\xa0",
        "ÉVA",
        "éva",
        "éva",
    ]
    last_names = ["ΟΔΟΣ", "οδος", "οδοσ", "İz", "i̇z", "Maß", "MASS"]
    names = list(product(first_names, last_names))
    rows = [
        {"id": -n, "nk_number": n, "first_name": first, "last_name": last}
        for n, (first, last) in enumerate(names)
    ]

    groups = defaultdict(list)
    for nk_number, name in enumerate(names):
        groups[
            tuple(re.sub("[ \t\xa0]+", " ", part).strip(" ").lower() for part in name)
        ].append(nk_number)
    duplicates = (
        group for name, group in groups.items() if all(name) and len(group) > 1
    )
    expected = sorted(
        (nk_number, *names[nk_number], max(group), len(group))
        for group in duplicates
        for nk_number in group
    )
    assert records(find_duplicate_customers(extracts(stage_customer=rows))) == expected


def test_each_task_config_is_validated_once(spark, odd_dir):
    configs = {
        row["seq"]: row["config"]
        for row in read_rows(odd_dir, MASTER_FEED)
        if row["config"] is not None
    }
    json_types = {
        seq: reference_json_type(config) for seq, config in sorted(configs.items())
    }
    source = Extracts(spark, odd_dir)
    assert records(validate_task_configs(source)) == [
        (seq, json_type is not None, json_type) for seq, json_type in json_types.items()
    ]
    violations = find_json_violations(
        source.read(MASTER_FEED), "seq", ["config"]
    ).distinct()
    assert records(violations) == [
        (seq, "config") for seq, json_type in json_types.items() if json_type is None
    ]


def test_counts_facts_with_missing_dimension_rows(extracts, warehouse):
    sales = [
        make_staged_sale(price=1),
        make_staged_sale(store=2, price=20),
        make_staged_sale("2010-01-01 00:00", store=2, price=300),
    ]
    load_sale_star(
        extracts(**make_dimension_rows(), stage_sale=sales), warehouse, NIGHT_1
    )
    warehouse.table(DIM_STORE).replace(
        warehouse.read(DIM_STORE).filter("id = 1")
    ).commit()
    unmatched_df = find_unmatched_facts(warehouse).filter("unmatched_facts > 0")
    assert records(unmatched_df) == [
        ("id_dim_date", 3, 1, 1, 300),
        ("id_dim_store", 3, 1, 2, 320),
    ]
