"""Code that runs inside inference tasks: model interfaces, built-in models and adapters.

Jobs take a loader rather than a model instance. A loader is any picklable zero-argument callable that returns a model,
such as a class or a `functools.partial` of one. Each Python worker calls the loader once.
"""
