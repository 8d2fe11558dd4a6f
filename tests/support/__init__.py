"""Shared test data builders, reference implementations and assertions."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
