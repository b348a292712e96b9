from docsheaf.cli import main

raise SystemExit(main())
