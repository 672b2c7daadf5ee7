"""Column expressions shared by the analyses."""

from revlens.functions.exprs import *
