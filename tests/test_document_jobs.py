"""Device document jobs checked by exact round trips."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from sensorlake.plans import documents
from sensorlake.tables import read_table


def test_retention_splits_without_loss_or_overlap(spark, data_root):
    folder = os.path.join(data_root, "odd")
    docs = read_table(spark, folder, "device_documents")
    live = documents.document_retention(spark, folder)
    cutoff = F.lit("2025-05-25 00:00:00").cast("timestamp")
    archived = docs.where(F.col("recorded_at") < cutoff)
    assert live.join(archived, "doc_id").count() == 0
    assert live.count() + archived.count() == docs.count()
