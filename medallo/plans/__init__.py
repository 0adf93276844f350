"""The strict and lenient jobs, and the named result tables built from them."""
