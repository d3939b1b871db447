"""DataFrame-to-DataFrame operators. The top-level modules are shared by the domain subpackages."""
