"""Pure column expressions: they compile into whole-stage code and never leave the JVM."""

from lendwatch.functions.columns import *
