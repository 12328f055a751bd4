"""Tests for the marginflow package."""

import pytest

pytest.register_assert_rewrite("tests.compare")
