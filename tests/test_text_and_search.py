"""Retrieval, routing and narration on rows built here."""

import numpy as np
import pandas as pd
from paddock.plans import text
from paddock.plans.workspace import Workspace


def test_race_cards_do_not_keep_whole_runner_rows(spark, sf_small):
    folder = f"{sf_small}/."  # another spelling, so that nothing is kept for it yet
    assert text.race_cards(spark, folder).count() > 0
    assert ("runner_table",) not in Workspace.of(spark, folder)._stages
