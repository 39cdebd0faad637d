"""Source directories for the corpus job tests."""

import pytest
