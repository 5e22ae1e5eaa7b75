import sys

from closebook.cli import main

sys.exit(main())
