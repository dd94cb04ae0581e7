from litscope.cli import main

main()
