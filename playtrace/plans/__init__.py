"""The whole job, its stage chain and the named queries."""
