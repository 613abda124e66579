"""Run a metering job: ``python -m cellmeter <job> …`` (see ``cellmeter.cli``)."""

from cellmeter.cli import main

if __name__ == "__main__":
    main()
