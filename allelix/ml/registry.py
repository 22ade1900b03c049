"""Saved versions of one model, and which of them is in use."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
